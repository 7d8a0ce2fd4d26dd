WITH pairs AS (
    SELECT
        s.movie_id AS seed_id, c.movie_id, c.title,
        len(list_intersect(s.all_genres, c.all_genres)) / greatest(list_unique(s.all_genres || c.all_genres), 1)
        + 4.5 * len(list_intersect(s.cast_tokens, c.cast_tokens))
        + 0.5 * coalesce(1 / (1 + abs(s.release_year - c.release_year) / 5), 0) AS similarity,
        c.avg_rating
    FROM parsed_enriched AS s
    JOIN rated_enriched AS c ON s.movie_id <> c.movie_id
)
SELECT
    seed_id,
    row_number() OVER (
        PARTITION BY seed_id ORDER BY round(similarity + 0.01 * avg_rating, 9) DESC, movie_id
    )::INT AS rec_rank,
    movie_id, title, similarity, avg_rating
FROM pairs
QUALIFY rec_rank <= 5
