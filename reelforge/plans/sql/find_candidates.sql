WITH local_matches AS (
    SELECT request_id, movie_id, place FROM substring_matches WHERE place <= 5
    UNION ALL
    SELECT request_id, movie_id, 5 + list_rank
    FROM fuzzy_titles
    WHERE request_id NOT IN (SELECT request_id FROM substring_matches WHERE place = 3)
), listed AS (
    SELECT request_id, min(place) AS place, 'local' AS source, movie_id AS candidate_id, title, release_year
    FROM local_matches
    JOIN parsed_movies USING (movie_id)
    GROUP BY request_id, movie_id, title, release_year
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY min(local_matches.place)) <= 5
    UNION ALL
    SELECT request_id, 10 + place, 'provider', provider_id, title, release_year FROM requested_hits WHERE place <= 5
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY place)::INT AS list_rank,
    * EXCLUDE (request_id, place)
FROM listed
