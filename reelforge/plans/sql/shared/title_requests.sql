-- The requests for a movie.
SELECT * FROM typed_requests WHERE coalesce(query_type, 'movie') = 'movie'
