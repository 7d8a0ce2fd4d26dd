-- The mean and count of each movie that is rated in training.
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
FROM ratings
WHERE rating IS NOT NULL
GROUP BY movie_id
