"""Jobs that train, save and evaluate the hit classifier, rating regressor and user rating model.

``settings`` defaults to each model's ``full`` preset, the production-size ensemble. For a trial run that takes
seconds, pass ``HitClassifier.PRESETS["compact"]`` or ``RatingRegressor.PRESETS["compact"]``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.learning import evaluation
from reelforge.operators.learning.models import (
    HitClassifier,
    RatingRegressor,
    TreeModel,
    TreeSettings,
)
from reelforge.operators.learning.training_data import TrainingData
from reelforge.operators.learning.user_ratings import UserRatingModel
from reelforge.operators.ratings.labels import class_balance, label_hits
from reelforge.operators.ratings.splits import TEST, TRAIN, select_split, split_users
from reelforge.operators.recommend.matrix import rating_cells
from reelforge.runtime import (
    materialize,
    materialize_and_measure,
    run_concurrently,
    work_folder,
)
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """A model's predictions for the train and test splits, and its evaluation metrics."""

    scored: DataFrame
    report: dict


def train_hit_classifier(
    spark: SparkSession,
    data_dir: Folders,
    model_dir: str | None = None,
    settings: TreeSettings = HitClassifier.PRESETS["full"],
    reuse: bool = False,
) -> DataFrame:
    """Train and save the hit classifier, and score the train and test movies.

    Writes class balance and test metrics to ``classifier_report.json``. With ``reuse``, an existing model in
    ``model_dir`` is evaluated instead. Falls back to the raw catalog if there is no enriched catalog, and
    behaves like ``train_hit_classifier_by_user_split`` if there is no readable split.
    """
    data = Dataset(spark, data_dir)
    if data.is_readable("holdout_ratings"):
        catalog = data.enriched if data.find("enriched_movies") else data.movies
        training = TrainingData.prepare(catalog, data.ratings, data.holdout)
    else:
        log.warning("No prepared split can be read, so the ratings are split by user.")
        training = _split_by_user(data)
    return train_and_evaluate_classifier(training, model_dir, settings, reuse).scored


def train_hit_classifier_by_user_split(
    spark: SparkSession,
    data_dir: Folders,
    model_dir: str | None = None,
    settings: TreeSettings = HitClassifier.PRESETS["full"],
) -> DataFrame:
    """Train and save a hit classifier on rating, year and genres alone, from the raw catalog and unsplit ratings.

    Use this job for unprepared data. The test split holds 20% of the users, with all their ratings.
    """
    return train_and_evaluate_classifier(
        _split_by_user(Dataset(spark, data_dir)), model_dir, settings
    ).scored


def train_rating_regressor(
    spark: SparkSession,
    data_dir: Folders,
    model_dir: str | None = None,
    settings: TreeSettings = RatingRegressor.PRESETS["full"],
    reuse: bool = False,
) -> DataFrame:
    """Train and save the regressor that predicts a movie's mean rating, and score the train and test movies.

    Writes test metrics to ``regressor_report.json``. With ``reuse``, an existing model in ``model_dir`` is
    evaluated instead. Requires the enriched catalog and a prepared split.
    """
    data = Dataset(spark, data_dir)
    training = TrainingData.prepare(data.enriched, data.ratings, data.holdout)
    return train_and_evaluate_regressor(training, model_dir, settings, reuse).scored


def save_models(
    training: TrainingData, model_dir: str, preset: str, *model_classes: type[TreeModel]
) -> None:
    """Train and save models concurrently, without evaluating them."""
    spark = training.films.sparkSession
    training_set = training.training_set()

    def train_and_save(kind: type[TreeModel]) -> None:
        kind.fit(training_set, kind.PRESETS[preset]).save(spark, model_dir)

    run_concurrently(
        spark, *[partial(train_and_save, model_cls) for model_cls in model_classes]
    )


def _split_by_user(data: Dataset) -> TrainingData:
    split_ratings = split_users(data.ratings)
    return TrainingData.prepare(
        data.movies,
        select_split(split_ratings, TRAIN),
        select_split(split_ratings, TEST),
    )


def train_and_evaluate_classifier(
    training: TrainingData,
    model_dir: str | None,
    settings: TreeSettings,
    reuse: bool = False,
) -> Evaluation:
    """Train or reuse the classifier, evaluate it and write its report."""

    def evaluate(model: HitClassifier) -> Evaluation:
        scored = materialize(
            model.score(label_hits(training.cases(), model.thresholds))
            .select(
                "side", "movie_id", "avg_rating", "rating_count", "hit", "probability"
            )
            .withColumn("predicted", evaluation.predicts_hit("probability").cast("int"))
        )
        train = select_split(scored, TRAIN)
        test = select_split(scored, TEST)
        metric_tasks = {
            "train_balance": lambda: class_balance(train).first().asDict(),
            "test_balance": lambda: class_balance(test).first().asDict(),
            "test_confusion_matrix": lambda: evaluation.confusion_matrix(test)
            .first()
            .asDict(),
            "test_class_scores": lambda: files.report_rows(
                evaluation.classification_report(test)
            ),
            "test_roc_auc": lambda: evaluation.roc_auc(test).first().auc,
        }
        metrics = run_concurrently(scored.sparkSession, *metric_tasks.values())
        return Evaluation(scored, dict(zip(metric_tasks, metrics, strict=True)))

    return _train_and_evaluate(
        HitClassifier, training, model_dir, settings, reuse, evaluate
    )


def train_and_evaluate_regressor(
    training: TrainingData,
    model_dir: str | None,
    settings: TreeSettings,
    reuse: bool = False,
) -> Evaluation:
    """Train or reuse the regressor, evaluate it and write its report."""

    def evaluate(model: RatingRegressor) -> Evaluation:
        scored = materialize(
            model.score(training.cases()).select(
                "side", "movie_id", "avg_rating", "predicted_rating"
            )
        )
        metrics = evaluation.regression_metrics(select_split(scored, TEST)).first()
        return Evaluation(scored, {"test_errors": metrics.asDict()})

    return _train_and_evaluate(
        RatingRegressor, training, model_dir, settings, reuse, evaluate
    )


def _train_and_evaluate(
    kind: type[TreeModel],
    training: TrainingData,
    model_dir: str | None,
    settings: TreeSettings,
    reuse: bool,
    evaluate: Callable[[TreeModel], Evaluation],
) -> Evaluation:
    spark = training.films.sparkSession
    folder = model_dir or work_folder(spark, "models")
    if reuse and kind.is_saved(spark, folder):
        result = evaluate(kind.load(spark, folder))
    else:
        model = kind.fit(training.training_set(), settings)
        save_model = partial(model.save, spark, folder, training.title_lookup())
        result, _ = run_concurrently(spark, partial(evaluate, model), save_model)
    files.write_report(spark, folder, f"{kind.NAME}_report", result.report)
    return result


def predict_user_ratings(
    spark: SparkSession,
    data_dir: Folders,
    model_dir: str | None = None,
    shrinkage: float = 3.0,
    sweeps: int = 3,
) -> DataFrame:
    """Train a user-movie rating model, save it as ``user_ratings``, and score the holdout set.

    Returns each held-out user-movie pair with its actual rating, the movie's mean as a baseline, and the
    saved model's prediction. Writes the baseline and model RMSE to ``user_rating_report.json``.
    """
    data = Dataset(spark, data_dir)
    folder = model_dir or work_folder(spark, "models")
    path = files.join_path(folder, "user_ratings")
    holdout = data.holdout.dropna(subset="rating")
    model = UserRatingModel.fit(rating_cells(data.ratings), shrinkage, sweeps)
    files.replace_table(spark, path, partial(model.save, spark))

    pairs = holdout.groupBy("user_id", "movie_id").agg(
        F.avg("rating").alias("actual_rating")
    )
    metric_exprs = {"pairs": F.count("*")} | {
        f"{prefix}_rmse": evaluation.regression_measures(
            F.col("actual_rating"), F.col(f"{prefix}_rating")
        )["rmse"]
        for prefix in ("predicted", "baseline")
    }
    scored, metrics = materialize_and_measure(
        UserRatingModel.load(spark, path).predict(pairs), *metric_exprs.values()
    )
    files.write_report(
        spark,
        folder,
        "user_rating_report",
        dict(zip(metric_exprs, metrics, strict=True)),
    )
    return scored
