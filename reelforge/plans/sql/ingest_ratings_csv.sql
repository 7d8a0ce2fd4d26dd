WITH split AS (
    SELECT
        line_id,
        [regexp_replace(f, '^"(.*)"$', '\1') FOR f IN string_split(line_text, ',')] AS fields,
        [if(regexp_full_match(f, '[0-9]+'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS whole,
        if(regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?'), try_cast(fields[3] AS DOUBLE), NULL) AS stars
    FROM rating_lines
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT
    line_id,
    coalesce(
        len(fields) = 4 AND list_count([whole[1], whole[2], whole[4]]) = 3
            AND (fields[3] = '' OR stars BETWEEN 0.5 AND 5),
        false
    ) AS accepted,
    if(accepted, whole[1], NULL) AS user_id,
    if(accepted, whole[2], NULL) AS movie_id,
    if(accepted, stars, NULL) AS rating,
    if(accepted, whole[4], NULL) AS rated_at
FROM split
