SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY rating_count DESC, movie_id)::INT AS list_rank,
    movie_id, title,
    trunc(filled_year)::INT AS "year",
    coalesce(array_to_string(genre_tokens, '|'), '') AS genres,
    trunc(filled_runtime)::INT AS runtime,
    cast_size::INT AS cast_size,
    avg_rating, rating_count
FROM title_requests
JOIN model_cases ON side = 'train' AND contains(lower(title), query_key)
QUALIFY list_rank <= 5
