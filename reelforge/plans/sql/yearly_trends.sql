WITH years AS (
    SELECT
        release_year,
        count(*) AS movie_count,
        coalesce(sum(popularity), 0)::BIGINT AS total_ratings,
        avg(runtime) AS avg_runtime,
        avg(cast_size) AS avg_cast_size
    FROM described_catalog
    LEFT JOIN movie_rating_stats USING (movie_id)
    WHERE is_enriched AND release_year BETWEEN 1920 AND 2025
    GROUP BY release_year
)
SELECT *, avg(avg_runtime) OVER recent AS runtime_smooth, avg(avg_cast_size) OVER recent AS cast_smooth
FROM years
WINDOW recent AS (ORDER BY release_year ROWS 4 PRECEDING)
