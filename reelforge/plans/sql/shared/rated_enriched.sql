-- The enriched movies with their training statistics, 0 if unrated.
SELECT e.*, coalesce(avg_rating, 0) AS avg_rating, coalesce(rating_count, 0) AS rating_count
FROM parsed_enriched AS e
LEFT JOIN train_stats USING (movie_id)
