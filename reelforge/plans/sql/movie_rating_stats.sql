SELECT
    movie_id,
    count(*) AS popularity,
    count(rating) AS rating_count,
    avg(rating) AS avg_rating,
    coalesce(stddev_samp(rating), 0) AS rating_std
FROM ratings
GROUP BY movie_id
