"""Validation jobs for the models saved in a ``model_dir``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.lists import join_items_by_rank
from reelforge.operators.learning import evaluation
from reelforge.operators.learning.features import (
    to_prediction_requests,
    find_feature_mismatches,
    prepare_request_films,
)
from reelforge.operators.learning.models import HitClassifier, RatingRegressor
from reelforge.operators.learning.release_gate import (
    GATE_SCHEMA,
    STRONG_R2,
    evaluate_release_gate,
    build_validation_table,
)
from reelforge.operators.learning.training_data import TrainingData
from reelforge.operators.ratings.labels import hit_thresholds, label_hits
from reelforge.runtime import (
    local_table,
    materialize,
    materialize_all,
    materialize_and_measure,
    stored_size,
    work_folder,
)
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders

log = logging.getLogger(__name__)

RELOAD_TOLERANCE = 1e-12


def verify_saved_classifier(
    spark: SparkSession, data_dir: Folders, model_dir: str
) -> DataFrame:
    """Evaluate the saved classifier on the test set, using the test set's medians as label thresholds.

    Also runs a save/load round trip through a new directory. ``changed_by_reload`` counts the
    movies whose predicted probability changes after reloading, and must be 0.
    """
    dataset = Dataset(spark, data_dir)
    model = HitClassifier.load(spark, model_dir)
    training = TrainingData.prepare(dataset.enriched, dataset.ratings, dataset.holdout)
    thresholds = hit_thresholds(training.test_stats)
    copy_dir = work_folder(spark, "models")
    model.save(spark, copy_dir)
    baseline = model.score(
        label_hits(training.test_cases(), thresholds)
    ).withColumnRenamed("probability", "before")
    scored = materialize(
        HitClassifier.load(spark, copy_dir)
        .score(baseline)
        .select("hit", "before", "probability")
    )
    is_hit = F.col("hit") == 1
    return scored.agg(
        F.count("*").alias("movie_count"),
        F.count_if(is_hit).alias("hit_count"),
        *thresholds.columns(),
        F.avg((evaluation.predicts_hit("probability") == is_hit).cast("int")).alias(
            "accuracy"
        ),
        evaluation.roc_auc(scored).select("auc").scalar().alias("roc_auc"),
        F.count_if(
            F.abs(F.col("probability") - F.col("before")) > RELOAD_TOLERANCE
        ).alias("changed_by_reload"),
    )


def classifier_roc_curve(
    spark: SparkSession, data_dir: Folders, model_dir: str
) -> DataFrame:
    """Compute the saved classifier's ROC curve on the test set, to help choose a decision threshold other than 0.5.

    Every distinct probability is a threshold. Labels come from the thresholds saved with the model.
    """
    dataset = Dataset(spark, data_dir)
    training = TrainingData.prepare(dataset.enriched, dataset.ratings, dataset.holdout)
    model = HitClassifier.load(spark, model_dir)
    return evaluation.roc_curve(
        model.score(label_hits(training.test_cases(), model.thresholds))
    )


def check_serving_parity(
    spark: SparkSession,
    data_dir: Folders,
    model_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect training/serving skew by replaying each training movie as a request and listing mismatched features.

    Requests use a default year instead of the training median, whole-minute runtimes and uncleaned lists. The saved
    rating model scores both versions to show the impact. ``parity_report.json`` records whether all vectors match.
    """
    dataset = Dataset(spark, data_dir)
    model = RatingRegressor.load(spark, model_dir)
    training = TrainingData.prepare(dataset.enriched, dataset.ratings)
    requests = to_prediction_requests(
        dataset.enriched.join(training.train_stats, "movie_id", "left_semi")
    )
    inputs = materialize_all(training.train_cases(), prepare_request_films(requests))
    features = model.layout.listing(spark)
    mismatches = (
        find_feature_mismatches(
            *[features.entries(films, "movie_id") for films in inputs]
        )
        .groupBy("movie_id")
        .agg(
            F.count("*").cast("int").alias("mismatch_count"),
            join_items_by_rank("feature", "feature_index").alias("mismatches"),
        )
    )
    training_predictions, serving_predictions = (
        model.score(films).select("movie_id", F.col("predicted_rating").alias(name))
        for films, name in zip(
            inputs, ("training_rating", "serving_rating"), strict=True
        )
    )
    comparison = (
        training_predictions.join(serving_predictions, "movie_id")
        .join(mismatches, "movie_id", "left")
        .fillna({"mismatch_count": 0, "mismatches": ""})
        .withColumn("feature_count", F.lit(model.trees.numFeatures))
        .select(
            "movie_id",
            "feature_count",
            "mismatch_count",
            "mismatches",
            "training_rating",
            "serving_rating",
        )
    )
    comparison, (n_mismatched,) = materialize_and_measure(
        comparison, F.count_if(F.col("mismatch_count") > 0)
    )
    metrics = {
        "movies": stored_size(comparison).rows,
        "with_mismatches": n_mismatched,
        "all_match": not n_mismatched,
    }
    files.write_report(
        spark, output_dir or work_folder(spark, "parity"), "parity_report", metrics
    )
    return comparison


def validate_rating_model(
    spark: SparkSession, data_dir: Folders, model_dir: str
) -> DataFrame:
    """Gate a release on the saved rating model's R squared.

    On the command line, the job exits with failure unless ``passed`` is true. A low test score only logs a warning.
    If the data or the model is missing, validation is skipped with a warning and returns an empty DataFrame.
    """
    dataset = Dataset(spark, data_dir)
    missing_inputs = [
        name for name in ("enriched_movies", "ratings") if not dataset.find(name)
    ]
    if not RatingRegressor.is_saved(spark, model_dir):
        missing_inputs.append("the saved regressor")
    if missing_inputs:
        log.warning(
            "Validation is skipped for lack of %s.", " and ".join(missing_inputs)
        )
        return local_table(spark, [], GATE_SCHEMA)
    dataset.require_columns("enriched_movies", ["title", "runtime"])
    dataset.require_columns("ratings", ["rating"])
    training = TrainingData.prepare(
        dataset.enriched, dataset.ratings, dataset.optional("holdout_ratings")
    )
    return run_gate(dataset.enriched, training, model_dir)


def run_gate(enriched: DataFrame, training: TrainingData, model_dir: str) -> DataFrame:
    """Evaluate the release gate for the regressor saved in ``model_dir``, and warn if its test score is low."""
    predictions = RatingRegressor.load(enriched.sparkSession, model_dir).score(
        training.films
    )
    validation_df = build_validation_table(
        enriched, training.train_stats, training.test_stats
    )
    gate_result = materialize(evaluate_release_gate(validation_df, predictions))
    metrics = gate_result.first()
    if not metrics.test_strong:
        log.warning(
            "The rating model's test R squared of %s is not above %s.",
            metrics.test_r2,
            STRONG_R2,
        )
    return gate_result
