SELECT
    movie_id, user_id,
    dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index,
    dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
    rating_sum, title
FROM matrix_cells
LEFT JOIN movies USING (movie_id)
WHERE movie_id IN (SELECT movie_id FROM movie_rating_stats ORDER BY popularity DESC, movie_id LIMIT 10000)
