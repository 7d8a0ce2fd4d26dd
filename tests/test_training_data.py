"""Tests for training data preparation. Movies and ratings are synthetic."""

from __future__ import annotations

from reelforge.operators.learning.training_data import TrainingData
from reelforge.runtime import materialize
from reelforge.sources.dataset import Dataset
from tests.support import assert_rows, recorded_plans, write_tables


def test_movies_are_joined_to_ratings_once_without_broadcast(spark, tmp_path):
    movies = [(movie_id, f"Film {movie_id} (1999)", "Drama") for movie_id in (1, 2, 3)]
    ratings = [(1, 1, 4.0), (2, 1, 2.0), (1, 2, 5.0), (1, 9, 1.0)]
    holdout = [(3, 2, 1.5)]
    dataset = Dataset(
        spark,
        write_tables(
            tmp_path, enriched_movies=movies, ratings=ratings, holdout_ratings=holdout
        ),
    )
    training_data = TrainingData.prepare(
        dataset.enriched, dataset.ratings, dataset.holdout
    )
    with recorded_plans(spark) as plans:
        for _ in range(3):
            examples_df = materialize(
                training_data.cases().select("side", "movie_id", "avg_rating")
            )
            assert_rows(
                examples_df, [("train", 1, 3.0), ("train", 2, 5.0), ("test", 2, 1.5)]
            )
    assert sum("Join" in plan for plan in plans) == 2
    assert not any("Broadcast" in plan for plan in plans)
