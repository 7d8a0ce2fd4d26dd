WITH figures AS (
    SELECT
        count(*) FILTER (side = 'train') AS train_rows,
        count(*) FILTER (side = 'test') AS test_rows,
        avg(rating) FILTER (side = 'train') AS train_mean,
        avg(rating) FILTER (side = 'test') AS test_mean,
        count(DISTINCT user_id) FILTER (side = 'train') AS train_users,
        count(DISTINCT user_id) FILTER (side = 'test') AS test_users,
        count(DISTINCT user_id) AS all_users,
        count(DISTINCT movie_id) FILTER (side = 'train') AS train_movies,
        count(DISTINCT movie_id) FILTER (side = 'test') AS test_movies,
        count(DISTINCT movie_id) AS all_movies
    FROM side_ratings
)
SELECT
    train_rows, test_rows,
    100 * test_rows / nullif(train_rows + test_rows, 0) AS test_pct,
    train_mean, test_mean,
    abs(train_mean - test_mean) AS mean_gap,
    train_users, test_users,
    train_users + test_users - all_users AS shared_users,
    100 * shared_users / nullif(all_users, 0) AS shared_users_pct,
    train_movies, test_movies,
    train_movies + test_movies - all_movies AS shared_movies,
    100 * shared_movies / nullif((SELECT count(*) FROM movies), 0) AS shared_movies_pct
FROM figures
