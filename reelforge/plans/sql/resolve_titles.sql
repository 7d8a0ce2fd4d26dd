WITH options AS (
    SELECT
        request_id, 1 AS priority, 'selected' AS matched_by, selected_movie_id AS movie_id, NULL::BIGINT AS provider_id
    FROM title_requests WHERE selected_movie_id IS NOT NULL
    UNION ALL
    SELECT request_id, 2, 'selected', NULL, selected_provider_id
    FROM title_requests WHERE selected_provider_id IS NOT NULL
    UNION ALL
    SELECT request_id, 3, 'substring', movie_id, NULL FROM substring_matches WHERE place = 1
    UNION ALL
    SELECT request_id, 4, 'fuzzy', movie_id, NULL FROM fuzzy_titles WHERE list_rank = 1
    UNION ALL
    SELECT request_id, 5, 'provider', NULL, provider_id FROM requested_hits WHERE place = 1
    UNION ALL
    SELECT request_id, 6, 'none', NULL, NULL FROM title_requests
)
SELECT request_id, matched_by, movie_id, provider_id
FROM options
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY priority) = 1
