WITH casts AS (
    SELECT movie_id, count(*) AS actors, avg(score) AS mean_score
    FROM (SELECT movie_id, unnest(list_distinct(cast_tokens)) AS actor FROM parsed_enriched)
    JOIN actor_scores USING (actor)
    GROUP BY movie_id
)
SELECT
    side, movie_id, avg_rating,
    coalesce(actors, 0)::INT AS scored_actors,
    coalesce(mean_score, (SELECT avg(avg_rating) FROM model_cases WHERE side = 'train')) AS potential
FROM model_cases
LEFT JOIN casts USING (movie_id)
