SELECT
    side, thresholds_from,
    count(movie_id) AS movie_count,
    count(*) FILTER (avg_rating >= rating_threshold AND rating_count >= count_threshold) AS hit_count,
    movie_count - hit_count AS flop_count,
    100 * hit_count / nullif(movie_count, 0) AS hit_pct,
    100 * flop_count / nullif(movie_count, 0) AS flop_pct
FROM (VALUES ('train', 'train'), ('test', 'train'), ('test', 'test')) AS wanted (side, thresholds_from)
LEFT JOIN model_cases USING (side)
LEFT JOIN side_thresholds USING (thresholds_from)
GROUP BY side, thresholds_from
