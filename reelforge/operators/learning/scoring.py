"""Predictions for unrated films. Scoring is row-wise and requires no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.lists import tokens
from reelforge.operators.learning.evaluation import predicts_hit
from reelforge.operators.learning.features import prepare_request_films
from reelforge.operators.learning.models import HitClassifier, RatingRegressor
from reelforge.operators.ratings.statistics import NEUTRAL_RATING

MAX_RATING = 5.0
REQUIRED_FIELDS = ["release_year", "runtime", "genres"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag that is true when all ``REQUIRED_FIELDS`` are non-null."""
    return requests.withColumn(
        "accepted", F.least(*[F.col(name).isNotNull() for name in REQUIRED_FIELDS])
    )


def to_default_requests(films: DataFrame) -> DataFrame:
    """Convert rows with a year, runtime, genres and cast into prediction requests with no overrides."""
    return films.withColumns(
        {
            "cast_size": F.lit(None).cast("int"),
            "user_rating": F.lit(None).cast("double"),
        }
    )


def mask_rejected(*column_names: str) -> list[Column]:
    """Return the given columns with values set to null for rejected requests."""
    return [F.when(F.col("accepted"), F.col(name)).alias(name) for name in column_names]


def _clipped_rating() -> Column:
    return F.greatest(F.lit(0.0), F.least("predicted_rating", F.lit(MAX_RATING)))


def _prediction_label() -> Column:
    return F.when(predicts_hit("probability"), "Hit").otherwise("Flop")


def predict_ratings(requests: DataFrame, regressor: RatingRegressor) -> DataFrame:
    """Add ``predicted_rating``, clipped to the rating scale and rounded to one decimal place."""
    return regressor.score(prepare_request_films(requests)).withColumn(
        "predicted_rating", F.bround(_clipped_rating(), 1)
    )


def predict_hits(
    requests: DataFrame, classifier: HitClassifier, regressor: RatingRegressor | None
) -> DataFrame:
    """Add predicted_rating, rating_source, used_rating, probability, prediction and confidence.

    The classifier requires a rating feature. It uses ``user_rating`` if present, falling back to the
    regressor's unrounded prediction, or to ``NEUTRAL_RATING`` if there is no regressor.
    """
    films = prepare_request_films(requests)
    rated = (
        regressor.score(films)
        if regressor
        else films.withColumn("predicted_rating", F.lit(NEUTRAL_RATING))
    )
    scored = classifier.score(
        rated.withColumn("avg_rating", F.coalesce("user_rating", _clipped_rating()))
    )
    rating_source = F.when(F.col("user_rating").isNotNull(), "user").otherwise(
        "model" if regressor else "default"
    )
    return scored.withColumns(
        {
            "cast_size": F.col("cast_size").cast("int"),
            "predicted_rating": F.bround(_clipped_rating(), 1),
            "rating_source": rating_source,
            "used_rating": F.col("avg_rating"),
            "prediction": _prediction_label(),
            "confidence": F.bround(
                100 * F.greatest("probability", 1 - F.col("probability")), 1
            ),
        }
    )


def build_form_requests(title_details: DataFrame) -> DataFrame:
    """Convert title lookup results into form prediction requests. Expects ``genres`` to be an array."""
    return title_details.withColumns(
        {
            "runtime": F.col("runtime").try_cast("int"),
            "cast_size": F.size(tokens("cast_names")),
            "cast_names": F.lit(None).cast("array<string>"),
            "user_rating": F.col("rating"),
        }
    )


def predict_forms(
    forms: DataFrame, classifier: HitClassifier, regressor: RatingRegressor
) -> DataFrame:
    """Run ``predict_hits``, adding the input ``form`` struct and ``estimated_rating`` from year, runtime and genres."""
    estimated = predict_ratings(
        to_default_requests(forms.withColumn("form", F.struct("*"))), regressor
    )
    requests = estimated.select(
        "form", "form.*", F.col("predicted_rating").alias("estimated_rating")
    )
    return predict_hits(requests, classifier, regressor)


def backtest_as_unreleased(
    rated_films: DataFrame, classifier: HitClassifier, regressor: RatingRegressor
) -> DataFrame:
    """Score films with their actual rating masked, adding predicted_rating, residual, probability and prediction."""
    predicted = regressor.score(rated_films).withColumn(
        "predicted_rating", _clipped_rating()
    )
    masked = predicted.withColumns(
        {"_actual": F.col("avg_rating"), "avg_rating": F.col("predicted_rating")}
    )
    evaluation_cols = {
        "avg_rating": F.col("_actual"),
        "residual": F.col("predicted_rating") - F.col("_actual"),
    }
    return (
        classifier.score(masked)
        .withColumns(evaluation_cols | {"prediction": _prediction_label()})
        .drop("_actual")
    )
