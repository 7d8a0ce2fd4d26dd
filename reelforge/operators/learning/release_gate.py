"""Validation that a rating model must pass before release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.functions.text import title_year
from reelforge.operators.learning.evaluation import regression_measures
from reelforge.sources.files import require_columns

REQUIRED_COLUMNS = ["year", "runtime", "rating_count", "avg_rating"]
# The minimum R squared required for release, and the test R squared above which a model is flagged as strong.
MIN_R2 = 0.1
STRONG_R2 = 0.3

GATE_SCHEMA = (
    "movie_count long, complete_count long, target_variance double, mse double, r2 double, passed boolean, "
    "test_r2 double, test_strong boolean"
)


def build_validation_table(
    enriched: DataFrame, train_stats: DataFrame, test_stats: DataFrame
) -> DataFrame:
    """Return all enriched movies with ``REQUIRED_COLUMNS`` and ``test_rating``, leaving missing values null."""
    return (
        enriched.select("movie_id", title_year("title").alias("year"), "runtime")
        .join(train_stats, "movie_id", "left")
        .join(
            test_stats.select("movie_id", F.col("avg_rating").alias("test_rating")),
            "movie_id",
            "left",
        )
    )


def evaluate_release_gate(
    validation_df: DataFrame, predictions: DataFrame, min_r2: float = MIN_R2
) -> DataFrame:
    """Return one row of regression metrics. R2 on complete rows determines ``passed``; test R2 is informational."""
    require_columns(validation_df.columns, REQUIRED_COLUMNS, "The validation table")
    is_complete = F.least(*[F.col(name).isNotNull() for name in REQUIRED_COLUMNS])
    metrics = regression_measures(
        F.when(is_complete, F.col("avg_rating")), F.col("predicted_rating")
    )
    test_r2 = regression_measures(F.col("test_rating"), F.col("predicted_rating"))["r2"]
    return validation_df.join(
        predictions.select("movie_id", "predicted_rating"), "movie_id"
    ).agg(
        F.count("*").alias("movie_count"),
        metrics["case_count"].alias("complete_count"),
        *[metrics[name].alias(name) for name in ("target_variance", "mse", "r2")],
        F.coalesce(metrics["r2"] >= min_r2, F.lit(False)).alias("passed"),
        test_r2.alias("test_r2"),
        F.coalesce(test_r2 > STRONG_R2, F.lit(False)).alias("test_strong"),
    )
