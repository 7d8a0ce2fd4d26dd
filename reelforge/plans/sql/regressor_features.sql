WITH features AS (
    SELECT * FROM (VALUES (1, 0, 'year', NULL), (3, 0, 'runtime', NULL), (4, 0, 'cast_size', NULL))
        AS f (kind, place, feature, source)
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY genre), genre, genre FROM model_genres
    UNION ALL
    SELECT 5, actor_rank, 'star_' || replace(actor, ' ', '_'), actor FROM top_actors
), layout AS (
    SELECT *, row_number() OVER (ORDER BY kind, place)::INT - 1 AS feature_index FROM features
)
SELECT
    side, movie_id, feature_index, feature,
    [filled_year, 1, filled_runtime, cast_size, 1][kind] AS feature_value,
    avg_rating AS target_rating
FROM model_cases
JOIN layout ON source IS NULL OR list_contains(if(kind = 2, genre_tokens, cast_tokens), source)
