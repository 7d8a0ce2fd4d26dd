WITH options AS (
    SELECT
        request_id, place, 'provider' AS source, title,
        coalesce(release_year, 2000) AS release_year,
        if(d.provider_id IS NULL, 0, runtime) AS runtime,
        coalesce(provider_genres, '') AS genres,
        coalesce(cast_names, '') AS cast_names,
        vote_average AS rating
    FROM title_requests AS r
    JOIN requested_hits AS h USING (request_id)
    LEFT JOIN flatten_provider_details AS d ON d.provider_id = h.provider_id
    WHERE place <= 10 AND (r.query_year IS NULL OR abs(h.release_year - r.query_year) <= 1)
    UNION ALL
    SELECT
        request_id, 10 + row_number() OVER (PARTITION BY request_id ORDER BY rating_count DESC, movie_id), 'local',
        title, release_year, runtime, genres, cast_names, avg_rating
    FROM title_requests
    JOIN rated_enriched ON lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) = query_key
    WHERE query_year IS NULL OR abs(release_year - query_year) <= 1
)
SELECT * EXCLUDE (place) FROM options QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY place) = 1
