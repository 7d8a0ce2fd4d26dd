WITH split AS (
    SELECT
        line_id,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS raw,
        array_to_string(raw, ',') = line_text AS well_formed,
        [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields
    FROM movie_lines
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT
    line_id,
    coalesce(
        well_formed AND len(fields) = 3
        AND regexp_full_match(fields[1], '[0-9]+') AND try_cast(fields[1] AS BIGINT) IS NOT NULL,
        false
    ) AS accepted,
    if(accepted, try_cast(fields[1] AS BIGINT), NULL) AS movie_id,
    if(accepted, fields[2], NULL) AS title,
    if(accepted, fields[3], NULL) AS genres
FROM split
