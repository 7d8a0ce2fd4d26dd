WITH numbers AS (
    SELECT
        movie_id,
        coalesce(release_year, median(release_year::DOUBLE) OVER (), 0) AS "year",
        coalesce(runtime, median(runtime) OVER (), 0) AS runtime,
        avg_rating,
        ln(1 + rating_count) AS log_count,
        cast_size::DOUBLE AS cast_size
    FROM described_catalog
)
SELECT
    movie_id, 'numeric' AS family, feature, raw_value,
    coalesce((raw_value - min(raw_value) OVER f) / nullif(max(raw_value) OVER f - min(raw_value) OVER f, 0), 0)
        AS scaled_value
FROM numbers UNPIVOT (raw_value FOR feature IN ("year", runtime, avg_rating, log_count, cast_size))
WINDOW f AS (PARTITION BY feature)
UNION ALL
SELECT movie_id, 'genre', genre, 1, if(count(*) OVER (PARTITION BY genre) < (SELECT count(*) FROM movies), 1, 0)
FROM (SELECT movie_id, unnest(all_genres) AS genre FROM described_catalog)
