WITH baskets AS (
    SELECT list_sort(list_distinct(genre_tokens)) AS basket, count(*) AS copies FROM parsed_movies GROUP BY basket
), subsets AS (
    SELECT [basket[place + 1] FOR place IN range(len(basket)) IF (mask >> place) & 1 = 1] AS members, copies
    FROM (SELECT *, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)
)
SELECT
    array_to_string(members, '|') AS genre_set,
    len(members)::INT AS set_size,
    sum(copies)::BIGINT AS movie_count,
    sum(copies) / (SELECT count(*) FROM movies) AS support
FROM subsets
GROUP BY members
HAVING 20 * sum(copies) >= (SELECT count(*) FROM movies)
