-- The search requests that are not blank, with their trimmed and their lowercased text.
SELECT *, regexp_replace(query_text, '^\s+|\s+$', '', 'g') AS typed, lower(typed) AS query_key
FROM search_requests
WHERE typed <> ''
