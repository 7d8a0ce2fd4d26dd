WITH scores AS (
    SELECT c.user_id, n.movie_id, sum(c.rating_sum * n.similarity) AS score, count(*) AS seed_count
    FROM matrix_cells AS c
    JOIN matrix_rows AS s ON s.movie_id = c.movie_id AND s.voters >= 100
    JOIN all_item_neighbours AS n ON n.seed_id = c.movie_id
    GROUP BY c.user_id, n.movie_id
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rec_rank,
    movie_id, title, score, seed_count
FROM scores
JOIN movies USING (movie_id)
ANTI JOIN matrix_cells USING (user_id, movie_id)
QUALIFY rec_rank <= 6
