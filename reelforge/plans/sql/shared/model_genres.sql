-- The genres of the training cases.
SELECT DISTINCT unnest(genre_tokens) AS genre FROM model_cases WHERE side = 'train'
