WITH seeds AS (
    SELECT
        provider_id,
        regexp_extract_all(if(lower(provider_genres) <> 'nan', provider_genres, ''), '[^|\s]([^|]*[^|\s])?')
            AS all_genres,
        regexp_extract_all(if(lower(cast_names) <> 'nan', cast_names, ''), '[^|\s]([^|]*[^|\s])?')
            AS cast_tokens,
        try_cast(regexp_extract(body ->> '$.release_date', '^[0-9]{4}') AS INT) AS release_year
    FROM flatten_provider_details
    JOIN newest_payloads USING (provider_id)
), pairs AS (
    SELECT
        provider_id, movie_id, title,
        len(list_intersect(s.all_genres, c.all_genres)) / greatest(list_unique(s.all_genres || c.all_genres), 1)
        + 4.5 * len(list_intersect(s.cast_tokens, c.cast_tokens))
        + 0.5 * coalesce(1 / (1 + abs(s.release_year - c.release_year) / 5), 0) AS similarity,
        avg_rating
    FROM seeds AS s
    JOIN rated_enriched AS c ON true
)
SELECT
    provider_id,
    row_number() OVER (
        PARTITION BY provider_id ORDER BY round(similarity + 0.01 * avg_rating, 9) DESC, movie_id
    )::INT AS rec_rank,
    movie_id, title, similarity, avg_rating
FROM pairs
QUALIFY rec_rank <= 5
