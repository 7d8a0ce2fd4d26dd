SELECT
    side, movie_id, title, filled_year, genres, avg_rating, rating_count,
    row_number() OVER (PARTITION BY title ORDER BY rating_count DESC, movie_id, side = 'test') = 1 AS preferred
FROM model_cases
