SELECT
    movie_count, rating_rows, user_count,
    rating_rows / nullif(movie_count, 0) AS ratings_per_movie,
    rating_rows / nullif(user_count, 0) AS ratings_per_user,
    min_rating, max_rating
FROM (
    SELECT
        (SELECT count(*) FROM movies) AS movie_count,
        count(*) AS rating_rows,
        count(DISTINCT user_id) AS user_count,
        min(rating) AS min_rating,
        max(rating) AS max_rating
    FROM ratings
)
