SELECT
    row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS genre_rank,
    genre,
    count(*) AS movie_count,
    count(*) >= 100 AS kept
FROM (SELECT unnest(all_genres) AS genre FROM parsed_enriched)
GROUP BY genre
QUALIFY genre_rank <= 20
