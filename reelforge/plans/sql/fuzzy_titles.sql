WITH pairs AS (
    SELECT
        request_id, movie_id, title, query_key, name,
        greatest(length(query_key), length(name)) AS longer,
        -- DuckDB counts edits in bytes, so a pair beyond ASCII is first rewritten with one byte per letter.
        if(
            strlen(query_key || name) = length(query_key || name),
            '',
            array_to_string(list_sort(list_distinct(string_split(query_key || name, ''))), '')
        ) AS alphabet
    FROM title_requests
    JOIN (SELECT *, lower(clean_title) AS name FROM parsed_movies)
        ON 5 * least(length(query_key), length(name)) > 3 * greatest(length(query_key), length(name))
), measured AS (
    SELECT *, levenshtein(translate(query_key, alphabet, bytes), translate(name, alphabet, bytes)) AS distance
    FROM (SELECT *, array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes FROM pairs)
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY distance / longer, movie_id)::INT AS list_rank,
    movie_id, title,
    100 * (1 - distance / longer) AS score
FROM measured
WHERE 5 * distance < 2 * longer
QUALIFY list_rank <= 5
