"""The full refresh: from raw tables to enriched catalog, models and rules that are ready to serve."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reelforge.operators.learning.models import HitClassifier, RatingRegressor
from reelforge.operators.learning.training_data import TrainingData
from reelforge.operators.ratings.splits import TRAIN, select_split
from reelforge.plans.enrichment import enrich_catalog
from reelforge.plans.insights import mine_genre_rules
from reelforge.plans.training import (
    train_and_evaluate_classifier,
    train_and_evaluate_regressor,
)
from reelforge.plans.validation import run_gate
from reelforge.runtime import local_table, work_folder
from reelforge.sources import files, releases
from reelforge.sources.dataset import Dataset, Folders

log = logging.getLogger(__name__)

OK, FAILED, SKIPPED = "ok", "failed", "skipped"
SOURCES = ["movies", "provider_hits", "provider_details", "ratings", "holdout_ratings"]
RETRIES = {"enrich": 2, "classifier": 1, "regressor": 1}

# A stage's status, row count and metric.
Outcome = tuple[str, int | None, float | None]


def retrain_all_models(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    preset: str = "full",
) -> DataFrame:
    """Check the sources, enrich, train both models, mine rules and validate; one row per stage.

    Stages after a failure are skipped. Models and rules go to a new folder below ``releases``, and
    ``release.json`` is switched to it only once validation has passed. Until then, and after any failure,
    the earlier release is served. A stopped run can simply be started again on the same folder.
    """
    raw = Dataset(spark, data_dir)
    folder = output_dir or work_folder(spark, "refresh")
    grown = Dataset(spark, folder)
    release = releases.new_release_name()
    draft = files.join_path(folder, release)

    @cache
    def training() -> TrainingData:
        return TrainingData.prepare(grown.enriched, raw.ratings, raw.holdout)

    def ingest() -> Outcome:
        for name in SOURCES:
            raw.path(name)
        return OK, raw.movies.count(), None

    def enrich() -> Outcome:
        enrich_catalog(spark, data_dir, folder)
        return OK, grown.enriched.count(), None

    def classifier() -> Outcome:
        _, report = train_and_evaluate_classifier(
            training(), draft, HitClassifier.PRESETS[preset]
        )
        return OK, report["train_balance"]["movie_count"], report["test_roc_auc"]

    def regressor() -> Outcome:
        scored, report = train_and_evaluate_regressor(
            training(), draft, RatingRegressor.PRESETS[preset]
        )
        return OK, select_split(scored, TRAIN).count(), report["test_errors"]["rmse"]

    def rules() -> Outcome:
        return OK, mine_genre_rules(spark, data_dir, draft).count(), None

    def validate() -> Outcome:
        verdict = run_gate(grown.enriched, training(), draft).first()
        return OK if verdict.passed else FAILED, verdict.complete_count, verdict.r2

    rows, status = [], OK
    for number, stage in enumerate(
        [ingest, enrich, classifier, regressor, rules, validate], start=1
    ):
        status, *figures = (
            _attempt_stage(stage) if status == OK else (SKIPPED, None, None)
        )
        rows.append((number, stage.__name__, status, *figures))
    files.write_report(spark, draft, "refresh_report", rows)
    if status == OK:
        releases.publish(spark, folder, release)
    return local_table(
        spark,
        rows,
        "stage_no int, stage string, status string, row_count long, metric double",
    )


def _attempt_stage(stage: Callable[[], Outcome]) -> Outcome:
    attempts = 1 + RETRIES.get(stage.__name__, 0)
    for attempt in range(1, attempts + 1):
        try:
            return stage()
        except Exception:
            log.exception(
                "Attempt %d of %d at stage '%s' failed.",
                attempt,
                attempts,
                stage.__name__,
            )
    return FAILED, None, None
