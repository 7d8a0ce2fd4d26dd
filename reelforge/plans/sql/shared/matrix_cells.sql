-- The movie-by-user matrix.
SELECT movie_id, user_id, sum(rating) AS rating_sum FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id, user_id
