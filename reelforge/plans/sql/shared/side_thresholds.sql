-- Each side's median mean and median count.
SELECT side AS thresholds_from, median(avg_rating) AS rating_threshold, median(rating_count::DOUBLE) AS count_threshold
FROM side_stats
GROUP BY side
