SELECT
    movie_id,
    avg(chunk_mean) AS avg_rating,
    sum(chunk_count)::BIGINT AS num_ratings,
    sum(chunk_mean * chunk_count) / nullif(sum(chunk_count) FILTER (chunk_mean IS NOT NULL), 0) AS weighted_rating
FROM rating_chunks
GROUP BY movie_id
