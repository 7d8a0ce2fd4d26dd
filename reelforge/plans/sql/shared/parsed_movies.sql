-- The catalog with its year, clean title and genre tokens.
SELECT
    *,
    try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT) AS release_year,
    regexp_replace(regexp_replace(title, '(?s)\([0-9]{4}\).*', ''), '^\s+|\s+$', '', 'g') AS clean_title,
    regexp_extract_all(if(lower(genres) <> 'nan', genres, ''), '[^|\s]([^|]*[^|\s])?') AS genre_tokens
FROM movies
