WITH patterns AS MATERIALIZED (
    SELECT DISTINCT typed, try(regexp_matches('', typed)) IS NOT NULL AS is_valid FROM title_requests
), found AS (
    SELECT typed, list(movie_id ORDER BY movie_id) AS ids
    FROM patterns
    JOIN movies ON regexp_matches(title, if(is_valid, typed, NULL), 'i')
    GROUP BY typed
)
SELECT
    request_id, is_valid,
    coalesce(len(ids), 0) AS match_count,
    coalesce(array_to_string(ids[1:5], '|'), '') AS first_ids
FROM title_requests
JOIN patterns USING (typed)
LEFT JOIN found USING (typed)
