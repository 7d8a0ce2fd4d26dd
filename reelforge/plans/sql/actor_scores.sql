SELECT actor, count(*) AS movie_count, avg(avg_rating) AS score
FROM (SELECT unnest(list_distinct(cast_tokens)) AS actor, avg_rating FROM model_cases WHERE side = 'train')
GROUP BY actor
