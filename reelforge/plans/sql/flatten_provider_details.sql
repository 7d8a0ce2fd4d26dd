WITH named AS (
    SELECT
        *,
        [json_extract_string(entry, '$.name') FOR entry IN json_extract(body, '$.credits.cast[*]')] AS actors,
        [json_extract_string(entry, '$.name') FOR entry IN json_extract(body, '$.genres[*]')] AS genres
    FROM newest_payloads
)
SELECT
    provider_id,
    CASE
        WHEN NOT json_exists(body, '$.runtime') THEN 0
        WHEN json_type(body, '$.runtime') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (body ->> '$.runtime')::DOUBLE
    END AS runtime,
    coalesce(array_to_string(actors[1:5], '|'), '') AS cast_names,
    coalesce(array_to_string(genres, '|'), '') AS provider_genres
FROM named
