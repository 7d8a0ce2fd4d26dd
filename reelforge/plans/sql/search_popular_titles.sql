SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY rating_count DESC, movie_id)::INT AS list_rank,
    movie_id, title, avg_rating, rating_count
FROM title_requests
JOIN title_lookup_table ON preferred AND contains(lower(title), query_key)
QUALIFY list_rank <= 10
