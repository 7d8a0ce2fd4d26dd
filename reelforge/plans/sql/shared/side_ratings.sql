-- The training and the test ratings together.
SELECT 'train' AS side, * FROM ratings
UNION ALL
SELECT 'test' AS side, * FROM holdout_ratings
