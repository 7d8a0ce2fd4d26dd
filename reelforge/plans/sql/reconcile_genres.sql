WITH kept AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(provider_tokens) AS incoming FROM parsed_enriched)
    JOIN model_genres ON contains(genre, incoming) OR contains(incoming, genre)
)
SELECT movie_id, coalesce(string_agg(genre, '|' ORDER BY genre), '') AS model_genres
FROM parsed_enriched
LEFT JOIN kept USING (movie_id)
GROUP BY movie_id
