-- Each enriched movie once, with its year, clean title and list tokens.
SELECT
    *,
    try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT) AS release_year,
    regexp_replace(regexp_replace(title, '(?s)\([0-9]{4}\).*', ''), '^\s+|\s+$', '', 'g') AS clean_title,
    regexp_extract_all(if(lower(genres) <> 'nan', genres, ''), '[^|\s]([^|]*[^|\s])?') AS genre_tokens,
    regexp_extract_all(if(lower(provider_genres) <> 'nan', provider_genres, ''), '[^|\s]([^|]*[^|\s])?')
        AS provider_tokens,
    regexp_extract_all(if(lower(cast_names) <> 'nan', cast_names, ''), '[^|\s]([^|]*[^|\s])?')
        AS cast_tokens,
    list_sort(list_distinct(genre_tokens || provider_tokens)) AS all_genres,
    if(lower(cast_names) NOT IN ('', 'nan'), len(string_split(cast_names, '|')), 0)::INT AS cast_pieces
FROM (SELECT DISTINCT * FROM enriched_movies)
