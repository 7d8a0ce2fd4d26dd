SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY avg_rating DESC, movie_id)::INT AS rec_rank,
    movie_id, title, avg_rating
FROM typed_requests
JOIN rated_enriched ON query_type = 'actor' AND contains(lower(cast_names), query_key)
QUALIFY rec_rank <= 5
