-- Each title request's current provider hits, numbered.
SELECT request_id, h.*, row_number() OVER (PARTITION BY request_id ORDER BY hit_rank) AS place
FROM title_requests AS r
JOIN current_provider_hits AS h ON h.query_key = r.query_key AND h.query_year IS NULL
