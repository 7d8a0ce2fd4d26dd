-- The mean and count of each movie that is rated on a side.
SELECT side, movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
FROM side_ratings
WHERE rating IS NOT NULL
GROUP BY side, movie_id
