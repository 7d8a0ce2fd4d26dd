WITH films AS (SELECT * FROM model_cases WHERE side = 'train')
SELECT
    movie_id, 'numeric' AS family,
    unnest(['avg_rating', 'year', 'runtime', 'cast_size']) AS feature,
    unnest([avg_rating, filled_year, filled_runtime, cast_size]) AS feature_value
FROM films
UNION
SELECT movie_id, family, feature, 1
FROM films
JOIN classifier_flags ON list_contains(if(family = 'genre', genre_tokens, cast_tokens), source)
