SELECT
    movie_id,
    row_number() OVER (ORDER BY count(user_id) DESC, movie_id) AS queue_rank,
    count(user_id) AS popularity,
    clean_title AS search_text,
    release_year AS search_year
FROM parsed_movies
LEFT JOIN ratings USING (movie_id)
WHERE movie_id NOT IN (SELECT movie_id FROM enriched_movies)
GROUP BY movie_id, clean_title, release_year
