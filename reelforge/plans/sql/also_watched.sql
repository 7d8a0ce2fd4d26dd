SELECT
    seed_id,
    row_number() OVER (PARTITION BY seed_id ORDER BY n.rec_rank)::INT AS rec_rank,
    movie_id, m.title, similarity,
    coalesce(e.avg_rating, 0) AS avg_rating
FROM all_item_neighbours AS n
JOIN movies AS m USING (movie_id)
LEFT JOIN rated_enriched AS e USING (movie_id)
WHERE n.rec_rank <= 6 AND seed_id IN (SELECT movie_id FROM matrix_rows WHERE voters >= 100)
