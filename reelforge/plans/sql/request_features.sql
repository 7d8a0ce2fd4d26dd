SELECT
    request_id, 'numeric' AS family,
    unnest(['avg_rating', 'year', 'runtime', 'cast_size']) AS feature,
    unnest([
        coalesce(user_rating, 0), coalesce(release_year, 2000), coalesce(runtime, 95),
        coalesce(cast_size, len(cast_names), 0)
    ]) AS feature_value
FROM scoring_requests
UNION
SELECT request_id, family, feature, 1
FROM scoring_requests
JOIN classifier_flags ON list_contains(if(family = 'genre', genres, cast_names), source)
