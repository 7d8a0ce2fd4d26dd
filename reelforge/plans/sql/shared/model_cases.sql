-- The enriched movies rated on each side, with the numbers that the models see.
SELECT
    *,
    coalesce(release_year, (SELECT median(release_year::DOUBLE) FROM parsed_enriched), 2000) AS filled_year,
    coalesce(runtime, 95) AS filled_runtime,
    len(cast_tokens)::DOUBLE AS cast_size
FROM parsed_enriched
JOIN side_stats USING (movie_id)
