"""Tests for model evaluation metrics, using inputs small enough to verify by hand."""

from __future__ import annotations

import pytest

from reelforge.operators.learning import evaluation
from tests.support import assert_rows


@pytest.fixture
def cases(spark):
    rows = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.5), (0, 0.1)]
    return spark.createDataFrame(rows, "hit int, probability double")


def test_probability_at_threshold_is_classified_as_flop(cases):
    assert_rows(evaluation.confusion_matrix(cases), [(1, 1, 1, 2, 0.6, 2 / 3, 2 / 3)])


def test_classification_report_includes_both_classes_and_averages(cases):
    scores = {
        "FLOP": (0.5, 2),
        "HIT": (2 / 3, 3),
        "macro avg": (7 / 12, 5),
        "weighted avg": (0.6, 5),
    }
    expected = [
        (label, score, score, score, support)
        for label, (score, support) in scores.items()
    ]
    assert_rows(evaluation.classification_report(cases), expected)


def test_tied_scores_share_one_roc_point_and_count_half_in_auc(cases, either_plan):
    curve = [
        (0.9, 1, 0, 1 / 3, 0.0),
        (0.6, 2, 1, 2 / 3, 0.5),
        (0.5, 3, 1, 1.0, 0.5),
        (0.1, 3, 2, 1.0, 1.0),
    ]
    assert_rows(evaluation.roc_curve(cases), curve)
    assert_rows(evaluation.roc_auc(cases), [(3, 2, 0.75)])


def test_metrics_avoid_division_by_zero_for_empty_class(cases):
    flops_df = cases.filter("probability < 0.2")
    assert_rows(evaluation.confusion_matrix(flops_df), [(1, 0, 0, 0, 1.0, 0.0, 0.0)])
    assert_rows(evaluation.roc_curve(flops_df), [(0.1, 0, 1, None, 1.0)])
    assert_rows(evaluation.roc_auc(cases.limit(0)), [(0, 0, None)])


def test_regression_metrics(spark):
    scored_df = spark.createDataFrame(
        [(1.0, 2.0), (5.0, 2.0)], "avg_rating double, predicted_rating double"
    )
    assert_rows(
        evaluation.regression_metrics(scored_df), [(2, 5.0, 5**0.5, 2.0, 4.0, -0.25)]
    )
    assert_rows(
        evaluation.regression_metrics(scored_df.filter("avg_rating = 1")),
        [(1, 1.0, 1.0, 1.0, 0.0, None)],
    )
