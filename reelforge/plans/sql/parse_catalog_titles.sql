SELECT
    movie_id, release_year, clean_title,
    coalesce(release_year, median(release_year::DOUBLE) OVER ()) AS filled_year,
    coalesce(array_to_string(genre_tokens, '|'), '') AS genre_list
FROM parsed_movies
