WITH lists AS MATERIALIZED (
    SELECT * FROM hybrid_catalog_recommendations
), seeds AS (
    SELECT seed_id, route, voters, count(movie_id) AS length FROM lists GROUP BY ALL
), unseen AS (
    SELECT user_id, movie_id FROM holdout_ratings WHERE rating IS NOT NULL
    EXCEPT
    SELECT user_id, movie_id FROM matrix_cells
), baselines AS (
    SELECT s.seed_id, p.seed_id AS movie_id
    FROM seeds AS s
    JOIN (SELECT * FROM seeds ORDER BY voters DESC, seed_id LIMIT 7) AS p ON p.seed_id <> s.seed_id
    QUALIFY row_number() OVER (PARTITION BY s.seed_id ORDER BY p.voters DESC, p.seed_id) <= s.length
), cases AS (
    SELECT route, seed_id, user_id
    FROM seeds
    JOIN matrix_cells ON movie_id = seed_id
    WHERE user_id IN (SELECT user_id FROM unseen)
), successes AS (
    SELECT DISTINCT cases.* FROM cases JOIN lists USING (seed_id) JOIN unseen USING (user_id, movie_id)
), baseline_successes AS (
    SELECT DISTINCT cases.* FROM cases JOIN baselines USING (seed_id) JOIN unseen USING (user_id, movie_id)
), counted AS (
    SELECT
        route,
        count(DISTINCT seed_id) AS seed_count,
        count(DISTINCT movie_id) AS listed_movies,
        (SELECT count(*) FROM cases WHERE route = lists.route) AS case_count,
        (SELECT count(*) FROM successes WHERE route = lists.route) AS success_count,
        (SELECT count(*) FROM baseline_successes WHERE route = lists.route) AS baseline_count
    FROM lists
    GROUP BY route
)
SELECT *, success_count / nullif(case_count, 0) AS success_rate, baseline_count / nullif(case_count, 0) AS baseline_rate
FROM counted
