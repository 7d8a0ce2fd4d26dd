SELECT DISTINCT
    search_id, hit_rank,
    lower(regexp_replace(query_text, '^\s+|\s+$', '', 'g')) AS query_key,
    query_year, provider_id, title,
    try_cast(regexp_extract(release_date, '^[0-9]{4}') AS INT) AS release_year,
    coalesce(vote_average, 0) AS vote_average,
    coalesce(vote_count, 0) AS vote_count
FROM provider_hits
QUALIFY search_id = first_value(search_id)
    OVER (PARTITION BY query_key, query_year ORDER BY fetched_at DESC, search_id DESC)
