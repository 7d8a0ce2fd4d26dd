SELECT
    request_id,
    coalesce(w.rec_rank, 0) AS rec_rank,
    CASE
        WHEN w.rec_rank IS NOT NULL THEN 'answered'
        WHEN t.query_type = 'actor' OR r.provider_id IS NOT NULL THEN 'needs_enrichment'
        WHEN r.movie_id IS NOT NULL AND coalesce(v.voters, 0) < 100 THEN 'needs_enrichment'
        ELSE 'nothing_found'
    END AS outcome,
    r.movie_id AS seed_id,
    w.movie_id, w.title, w.similarity,
    if(w.rec_rank IS NOT NULL, 0::DOUBLE, NULL) AS avg_rating
FROM search_requests
LEFT JOIN typed_requests AS t USING (request_id)
LEFT JOIN (SELECT * FROM resolve_titles WHERE matched_by <> 'provider') AS r USING (request_id)
LEFT JOIN matrix_rows AS v ON v.movie_id = r.movie_id
LEFT JOIN also_watched AS w ON w.seed_id = r.movie_id
