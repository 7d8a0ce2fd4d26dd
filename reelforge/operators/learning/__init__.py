"""Features, models, scoring, evaluation, clustering and projection."""
