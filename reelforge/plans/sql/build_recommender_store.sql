SELECT
    movie_id, user_id,
    dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index,
    dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
    rating_sum,
    count(*) OVER (PARTITION BY movie_id) AS voters
FROM matrix_cells
