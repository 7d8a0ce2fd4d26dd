SELECT
    m.movie_id AS seed_id,
    coalesce(rec_rank, 0) AS rec_rank,
    coalesce(voters, 0) AS voters,
    coalesce(route, 'none') AS route,
    l.movie_id, l.title, similarity, avg_rating
FROM movies AS m
LEFT JOIN matrix_rows AS v ON v.movie_id = m.movie_id
LEFT JOIN movie_lists AS l ON l.seed_id = m.movie_id
