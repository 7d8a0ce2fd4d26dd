"""Jobs that compute predictions and feature importances from the saved models.

Each job loads its models from ``model_dir`` and raises an error if they are missing. If the
folder is managed by ``retrain_all_models``, the models come from its latest validated release.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.lists import join_items, tokens
from reelforge.operators.catalog.deliveries import parse_upload_lines
from reelforge.operators.catalog.vocabulary import match_known_genres
from reelforge.operators.learning import scoring
from reelforge.operators.learning.models import (
    HitClassifier,
    RatingRegressor,
    TreeModel,
    top_feature_groups,
    top_features,
)
from reelforge.operators.learning.training_data import TrainingData
from reelforge.operators.ratings.labels import hit_thresholds, label_hits
from reelforge.plans.search import lookup_details
from reelforge.runtime import materialize, run_concurrently, work_folder
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders
from reelforge.sources.releases import resolve_release_path

log = logging.getLogger(__name__)


def load_both_models(
    spark: SparkSession, model_dir: str
) -> tuple[HitClassifier, RatingRegressor]:
    """Load the classifier and the regressor from the same release in ``model_dir``."""
    release_dir = resolve_release_path(spark, model_dir)
    return tuple(
        run_concurrently(
            spark,
            *[
                partial(model_cls.load, spark, release_dir)
                for model_cls in (HitClassifier, RatingRegressor)
            ],
        )
    )


def predict_request_ratings(
    spark: SparkSession, data_dir: Folders, model_dir: str
) -> DataFrame:
    """Validate the ``scoring_requests`` table, and predict a star rating for each accepted request.

    Year, runtime and genres are required. Out-of-vocabulary genres and actors are ignored.
    """
    data = Dataset(spark, data_dir)
    requests = scoring.validate_requests(data.scoring_requests)
    regressor = RatingRegressor.load(spark, model_dir)
    prediction_cols = scoring.mask_rejected("predicted_rating")
    return scoring.predict_ratings(requests, regressor).select(
        "request_id", "accepted", *prediction_cols
    )


def predict_request_hits(
    spark: SparkSession, data_dir: Folders, model_dir: str
) -> DataFrame:
    """Predict hit or flop for each accepted request in ``scoring_requests``, using its supplied or predicted rating.

    If only the classifier is saved, missing ratings default to 3.0.
    """
    data = Dataset(spark, data_dir)
    requests = scoring.validate_requests(data.scoring_requests)
    if not RatingRegressor.is_saved(spark, model_dir):
        models = HitClassifier.load(spark, model_dir), None
        log.warning(
            "No regressor is saved in %s, so unrated films are taken to be average.",
            model_dir,
        )
    else:
        models = load_both_models(spark, model_dir)
    prediction_cols = scoring.mask_rejected(
        "rating_source", "used_rating", "probability", "prediction", "confidence"
    )
    return scoring.predict_hits(requests, *models).select(
        "request_id", "accepted", *prediction_cols
    )


def score_uploaded_csv(
    spark: SparkSession,
    data_dir: Folders,
    model_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each line of ``upload_lines`` with both models. Invalid lines are marked rejected and do not fail the job.

    ``upload_scores.parquet`` also includes the file name and line number, so the input order can be restored.
    """
    data = Dataset(spark, data_dir)
    requests = scoring.to_default_requests(
        parse_upload_lines(data.delivery("upload_lines"))
    )
    scored = scoring.predict_hits(requests, *load_both_models(spark, model_dir)).select(
        "file_name",
        "line_no",
        "line_id",
        "accepted",
        *scoring.mask_rejected("title", "release_year", "runtime", "cast_size"),
        *scoring.mask_rejected("predicted_rating", "probability", "prediction"),
    )
    path = files.join_path(
        output_dir or work_folder(spark, "uploads"), "upload_scores.parquet"
    )
    return files.write_parquet(scored, path).drop("file_name", "line_no")


def score_looked_up_titles(
    spark: SparkSession, data_dir: Folders, model_dir: str, reconcile: bool = False
) -> DataFrame:
    """Look up each user-entered title's details, and predict its rating and hit label as if it were unreleased.

    Users do not need to enter runtime, genres or cast. The rating returned by the lookup is
    ignored. With ``reconcile``, the provider's genres are first mapped to the classifier's vocabulary.
    """
    models = load_both_models(spark, model_dir)
    details = _load_title_details(spark, data_dir, models[0] if reconcile else None)
    requests = scoring.to_default_requests(
        details.withColumn("cast_names", tokens("cast_names"))
    )
    return scoring.predict_hits(requests, *models).select(
        "request_id",
        "source",
        "title",
        "cast_size",
        "predicted_rating",
        "probability",
        "prediction",
    )


def score_prediction_forms(
    spark: SparkSession, data_dir: Folders, model_dir: str
) -> DataFrame:
    """Populate a prediction form from each user-entered title's details, and score it with both models.

    The form holds the year, runtime in whole minutes, cast size (no names), looked-up rating, and
    genres mapped to the classifier's vocabulary. A form missing its year or runtime is not ``accepted``.
    """
    classifier, regressor = load_both_models(spark, model_dir)
    forms = scoring.validate_requests(
        scoring.build_form_requests(_load_title_details(spark, data_dir, classifier))
    )
    return scoring.predict_forms(forms, classifier, regressor).select(
        "form.request_id",
        "form.source",
        "form.release_year",
        "form.runtime",
        "form.cast_size",
        join_items("form.genres").alias("model_genres"),
        F.col("form.user_rating").alias("form_rating"),
        "accepted",
        *scoring.mask_rejected("estimated_rating", "probability", "prediction"),
    )


def _load_title_details(
    spark: SparkSession, data_dir: Folders, reconciled_with: TreeModel | None
) -> DataFrame:
    """Return ``lookup_details`` with ``genres`` as an array, mapped to a model's vocabulary if one is given."""
    details = materialize(
        lookup_details(spark, data_dir).withColumn("genres", tokens("genres"))
    )
    if reconciled_with is None:
        return details
    mapped_genres = match_known_genres(
        details,
        "request_id",
        F.col("genres"),
        reconciled_with.layout.listing(spark).genres,
    )
    return details.drop("genres").join(
        mapped_genres.withColumnRenamed("model_genres", "genres"), "request_id"
    )


def prerelease_backtest(
    spark: SparkSession, data_dir: Folders, model_dir: str
) -> DataFrame:
    """Score every rated movie as if unreleased, and return both predictions alongside the actual values.

    The classifier uses the predicted rating instead of the actual one, as it would before a movie's release.
    This measures end-to-end performance more realistically than the classifier's own report.
    """
    data = Dataset(spark, data_dir)
    models = load_both_models(spark, model_dir)
    training = TrainingData.prepare(data.enriched, data.ratings)
    examples = label_hits(training.train_cases(), hit_thresholds(training.train_stats))
    return scoring.backtest_as_unreleased(examples, *models).select(
        "movie_id",
        "avg_rating",
        "hit",
        "predicted_rating",
        "residual",
        "probability",
        "prediction",
    )


def feature_importance(spark: SparkSession, model_dir: str, k: int = 10) -> DataFrame:
    """Return the hit classifier's top ``k`` features by importance.

    A feature's importance is its share of the total gain across all tree splits.
    """
    return top_features(HitClassifier.load(spark, model_dir).importances(spark), k)


def importance_by_family(spark: SparkSession, model_dir: str, k: int = 5) -> DataFrame:
    """Rank the classifier's feature groups (star actors, genres and each numeric feature) by total importance.

    The hundreds of binary flags each look negligible next to a numeric feature, but may matter in aggregate.
    """
    return top_feature_groups(
        HitClassifier.load(spark, model_dir).importances(spark), k
    )
