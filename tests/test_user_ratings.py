"""Tests for the user rating model, checked against a closed-form solution and holdout ratings."""

from __future__ import annotations

import numpy as np
import pytest

from reelforge.plans.training import predict_user_ratings
from tests.support import assert_matches_sql, assert_rows, read_report, write_tables

BASELINES_SQL = """
    SELECT user_id, movie_id, actual_rating, coalesce(mean, (SELECT avg(rating) FROM ratings), 3) AS baseline_rating
    FROM (SELECT user_id, movie_id, avg(rating) AS actual_rating FROM holdout_ratings WHERE rating NOTNULL GROUP BY ALL)
    LEFT JOIN (SELECT movie_id, avg(rating) AS mean FROM ratings GROUP BY ALL) USING (movie_id)
"""


def test_model_outperforms_movie_mean_baseline_on_holdout(spark, sample_dir, tmp_path):
    scores_df = predict_user_ratings(spark, sample_dir, str(tmp_path))
    assert_matches_sql(scores_df.drop("predicted_rating"), BASELINES_SQL, sample_dir)
    scores = scores_df.toPandas()
    errors = {
        f"{kind}_rmse": scores[f"{kind}_rating"].sub(scores.actual_rating)
        for kind in ("predicted", "baseline")
    }
    errors = {
        name: residuals.pow(2).mean() ** 0.5 for name, residuals in errors.items()
    }
    assert errors["predicted_rmse"] <= 0.96 * errors["baseline_rmse"]
    assert read_report(tmp_path, "user_rating_report") == pytest.approx(
        errors | {"pairs": len(scores)}
    )


def test_user_and_movie_biases_match_ridge_regression(spark, tmp_path, either_plan):
    rng = np.random.default_rng(1)
    ratings = [
        (*map(int, rng.integers(0, (12, 5))), float(rng.integers(1, 6)))
        for _ in range(60)
    ]
    holdout = [
        (user_id, movie_id, 1.0) for user_id in (0, 7, 98, 99) for movie_id in (0, 4, 9)
    ]
    data_dir = write_tables(
        tmp_path, ratings=[*ratings, (99, 0, None)], holdout_ratings=holdout
    )

    def one_hot_encode(rows: list[tuple]) -> np.ndarray:
        return np.array(
            [
                [*(np.arange(12) == user), *(np.arange(5) == movie)]
                for user, movie, _ in rows
            ],
            float,
        )

    x_train = one_hot_encode(ratings)
    y_train = np.array([row[2] for row in ratings])
    biases = np.linalg.solve(
        x_train.T @ x_train + 20 * np.eye(17), x_train.T @ (y_train - y_train.mean())
    )
    scores = (
        predict_user_ratings(spark, data_dir, shrinkage=20)
        .toPandas()
        .sort_values(["user_id", "movie_id"])
    )
    assert list(scores.predicted_rating) == pytest.approx(
        y_train.mean() + one_hot_encode(holdout) @ biases, abs=1e-3
    )


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (3.0, 3.0)), ([(1, 1, 40.0)], (40.0, 5.0))]
)
def test_predictions_default_without_ratings_and_clip_to_rating_scale(
    spark, tmp_path, ratings, expected
):
    data_dir = write_tables(
        tmp_path,
        ratings=ratings,
        holdout_ratings=[(1, 1, 2.0), (1, 1, 3.0), (2, 1, None)],
    )
    assert_rows(
        predict_user_ratings(spark, data_dir, sweeps=1), [(1, 1, 2.5, *expected)]
    )
