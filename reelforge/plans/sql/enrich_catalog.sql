SELECT
    movie_id, m.title, m.genres,
    if(d.provider_id IS NULL, 0, d.runtime) AS runtime,
    coalesce(d.cast_names, '') AS cast_names,
    coalesce(d.provider_genres, '') AS provider_genres
FROM parsed_movies AS m
JOIN current_provider_hits AS h
    ON h.query_key = lower(m.clean_title) AND h.query_year IS NOT DISTINCT FROM m.release_year
LEFT JOIN flatten_provider_details AS d ON d.provider_id = h.provider_id
WHERE movie_id NOT IN (SELECT movie_id FROM enriched_movies)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY hit_rank) = 1
