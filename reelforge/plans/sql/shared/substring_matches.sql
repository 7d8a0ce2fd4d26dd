-- Every catalog title that contains a title request's query, numbered by id.
SELECT request_id, movie_id, row_number() OVER (PARTITION BY request_id ORDER BY movie_id) AS place
FROM title_requests
JOIN movies ON contains(lower(title), query_key)
