-- The whole catalog with whatever enrichment and ratings it has.
SELECT
    movie_id, m.title, m.release_year, e.runtime,
    e.cast_pieces IS NOT NULL AS is_enriched,
    coalesce(e.cast_pieces, 0) AS cast_size,
    coalesce(avg_rating, 0) AS avg_rating,
    coalesce(rating_count, 0) AS rating_count,
    list_distinct(m.genre_tokens || coalesce(e.provider_tokens, [])) AS all_genres
FROM parsed_movies AS m
LEFT JOIN parsed_enriched AS e USING (movie_id)
LEFT JOIN train_stats USING (movie_id)
