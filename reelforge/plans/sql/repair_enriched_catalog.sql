SELECT
    movie_id,
    nullif(title, '') AS title,
    nullif(genres, '') AS genres,
    runtime,
    nullif(cast_names, '') AS cast_names,
    nullif(provider_genres, '') AS provider_genres,
    release_year, avg_rating, rating_count
FROM rated_enriched
