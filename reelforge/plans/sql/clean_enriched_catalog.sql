SELECT
    movie_id,
    coalesce(runtime, 95) AS runtime,
    coalesce(array_to_string(cast_tokens, '|'), '') AS cast_list,
    len(cast_tokens)::INT AS cast_size,
    cast_pieces AS raw_cast_size,
    coalesce(array_to_string(all_genres, '|'), '') AS all_genres
FROM parsed_enriched
