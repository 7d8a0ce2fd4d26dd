-- The names that set a flag of the classifier.
SELECT 'genre' AS family, genre AS source, genre AS feature FROM model_genres
UNION ALL
SELECT 'star', actor, 'star_' || replace(actor, ' ', '_') FROM top_actors WHERE in_classifier
