"""Tests for the full refresh: stages, retries and the release marker."""

from __future__ import annotations

import shutil

import pytest

from reelforge.errors import JobError
from reelforge.operators.learning.models import HitClassifier
from reelforge.plans import refresh
from reelforge.plans.insights import saved_genre_rules
from reelforge.plans.scoring import predict_request_hits, predict_request_ratings
from reelforge.sources import releases
from tests.support import assert_rows

STAGES = ["ingest", "enrich", "classifier", "regressor", "rules", "validate"]


def test_failed_refresh_keeps_serving_previous_release(
    spark, odd_dir, trained, tmp_path, monkeypatch
):
    def fail_validation(*args):
        raise OSError("stopped for the test")

    shutil.copytree(trained.folder, tmp_path / "releases" / "earlier")
    releases.publish(spark, str(tmp_path), "releases/earlier")
    previous_predictions = predict_request_hits(spark, odd_dir, str(tmp_path)).collect()
    monkeypatch.setattr(refresh, "run_gate", fail_validation)
    stage_results = sorted(
        refresh.retrain_all_models(spark, odd_dir, str(tmp_path), "compact").collect()
    )
    assert [row.status for row in stage_results] == ["ok"] * 5 + ["failed"]
    assert_rows(
        predict_request_hits(spark, odd_dir, str(tmp_path)), previous_predictions
    )
    with pytest.raises(JobError, match="validated releases"):
        HitClassifier.load(spark, str(tmp_path)).save(spark, str(tmp_path))


def test_missing_catalog_fails_first_stage_and_publishes_nothing(
    spark, odd_dir, tmp_path
):
    stage_results = sorted(
        refresh.retrain_all_models(spark, tmp_path / "nowhere", str(tmp_path)).collect()
    )
    assert [row[2:] for row in stage_results] == [("failed", None, None)] + [
        ("skipped", None, None)
    ] * 5
    with pytest.raises(JobError, match="No regressor is saved"):
        predict_request_ratings(spark, odd_dir, str(tmp_path))
