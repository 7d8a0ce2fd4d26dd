WITH numbers AS (
    SELECT
        movie_id,
        if(rating_count > 0, avg_rating, 3) AS avg_rating,
        ln(1 + rating_count) AS log_rating_count,
        coalesce(runtime, median(runtime) OVER (), 0) AS runtime,
        coalesce(release_year, median(release_year::DOUBLE) OVER (), 0) AS "year"
    FROM rated_enriched
), entries AS (
    SELECT movie_id, feature, raw_value
    FROM numbers UNPIVOT (raw_value FOR feature IN (avg_rating, log_rating_count, runtime, "year"))
    UNION ALL
    SELECT movie_id, 'genre_' || genre, list_contains(all_genres, genre)::DOUBLE
    FROM parsed_enriched
    JOIN top_genres ON kept
)
SELECT *, coalesce((raw_value - avg(raw_value) OVER f) / nullif(stddev_pop(raw_value) OVER f, 0), 0) AS z_score
FROM entries
WINDOW f AS (PARTITION BY feature)
