-- Each movie's list: by co-ratings with at least 100 voters, else by content.
SELECT 'collaborative' AS route, * FROM also_watched
UNION ALL
SELECT 'content', * FROM similar_content WHERE seed_id NOT IN (SELECT movie_id FROM matrix_rows WHERE voters >= 100)
