SELECT 'full' AS run_mode, movie_id, avg_rating, rating_count, runtime, cast_size, is_enriched FROM described_catalog
UNION ALL
SELECT 'no_ratings', movie_id, 3, 0, runtime, cast_size, is_enriched FROM described_catalog
UNION ALL
SELECT 'no_enrichment', movie_id, avg_rating, rating_count, 90, 0, false FROM described_catalog
