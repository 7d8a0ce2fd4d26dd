-- Each provider id's newest payload; an empty object if that is broken.
SELECT
    provider_id,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload ELSE '{}' END::JSON AS body
FROM provider_details
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
