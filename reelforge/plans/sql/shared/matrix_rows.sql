-- Each movie's voters and the norm of its row of the matrix.
SELECT movie_id, count(*) AS voters, sqrt(sum(rating_sum * rating_sum)) AS norm FROM matrix_cells GROUP BY movie_id
