SELECT
    row_number() OVER (ORDER BY count(*) DESC, actor)::INT AS actor_rank,
    actor,
    count(*) AS appearances,
    actor_rank <= 500 AS in_classifier
FROM (SELECT unnest(cast_tokens) AS actor FROM parsed_enriched)
GROUP BY actor
QUALIFY actor_rank <= 1000
