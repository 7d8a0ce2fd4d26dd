SELECT
    side, movie_id, avg_rating, rating_count, rating_threshold, count_threshold,
    if(avg_rating >= rating_threshold AND rating_count >= count_threshold, 1, 0) AS hit
FROM model_cases
LEFT JOIN side_thresholds ON thresholds_from = 'train'
