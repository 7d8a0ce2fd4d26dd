WITH RECURSIVE listed AS MATERIALIZED (
    SELECT
        request_id, row_number() OVER (PARTITION BY request_id ORDER BY movie_id) AS place, 'local' AS source,
        title, release_year, avg_rating AS rating, rating_count AS votes, lower(clean_title) AS name
    FROM title_requests
    JOIN rated_enriched ON contains(lower(title), query_key)
    QUALIFY place <= 5
    UNION ALL
    SELECT request_id, 5 + place, 'provider', title, release_year, vote_average, vote_count, lower(title)
    FROM requested_hits
    WHERE place <= 5
), repeats AS MATERIALIZED (
    SELECT request_id, hit.place, list(other.place) AS of_places
    FROM listed AS hit
    JOIN listed AS other USING (request_id, name)
    WHERE other.place < hit.place AND abs(hit.release_year - other.release_year) <= 1
    GROUP BY request_id, hit.place
), walk AS (
    SELECT request_id, 5::BIGINT AS step, range(1, 6) AS kept FROM title_requests
    UNION ALL
    SELECT walk.request_id, step + 1, if(list_has_any(kept, of_places), kept, list_append(kept, step + 1))
    FROM walk
    LEFT JOIN repeats ON repeats.request_id = walk.request_id AND repeats.place = step + 1
    WHERE step < 10
)
SELECT
    request_id, row_number() OVER (PARTITION BY request_id ORDER BY place)::INT AS list_rank,
    source, title, release_year, rating, votes
FROM listed
JOIN walk USING (request_id)
WHERE step = 10 AND list_contains(kept, place)
