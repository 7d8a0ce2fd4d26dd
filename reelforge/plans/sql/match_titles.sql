SELECT
    request_id,
    count(movie_id) AS match_count,
    coalesce(string_agg(movie_id, '|' ORDER BY movie_id) FILTER (place <= 10), '') AS first_ids
FROM title_requests
LEFT JOIN substring_matches USING (request_id)
GROUP BY request_id
