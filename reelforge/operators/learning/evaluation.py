"""Exact evaluation metrics for hit classification and rating regression.

Classification metrics expect a 0/1 ``hit`` label column and a ``probability`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.numbers import ratio_or_zero
from reelforge.operators.core.ranking import with_running_totals
from reelforge.runtime import materialize, materialize_and_measure

HIT_CUTOFF = 0.5


def predicts_hit(probability_col: str) -> Column:
    """Return whether the probability exceeds ``HIT_CUTOFF``. Exactly 0.5 is classified as a flop."""
    return F.col(probability_col) > HIT_CUTOFF


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix counts, accuracy, and precision and recall for the hit class."""
    is_hit = F.col("hit") == 1
    predicted_hit = predicts_hit("probability")
    outcomes = {
        "true_neg": ~is_hit & ~predicted_hit,
        "false_pos": ~is_hit & predicted_hit,
        "false_neg": is_hit & ~predicted_hit,
        "true_pos": is_hit & predicted_hit,
    }
    return predictions.agg(
        *[F.count_if(outcome).alias(name) for name, outcome in outcomes.items()],
        ratio_or_zero(F.count_if(is_hit == predicted_hit), F.count("*")).alias(
            "accuracy"
        ),
        ratio_or_zero(
            F.count_if(is_hit & predicted_hit), F.count_if(predicted_hit)
        ).alias("hit_precision"),
        ratio_or_zero(F.count_if(is_hit & predicted_hit), F.count_if(is_hit)).alias(
            "hit_recall"
        ),
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support for each class, followed by macro and weighted averages."""

    def compute_class_metrics(
        tp_col: str, fp_col: str, fn_col: str
    ) -> tuple[list[Column], Column]:
        predicted_count = F.col(tp_col) + F.col(fp_col)
        support = F.col(tp_col) + F.col(fn_col)
        f1 = ratio_or_zero(2 * F.col(tp_col), predicted_count + support)
        return [
            ratio_or_zero(tp_col, predicted_count),
            ratio_or_zero(tp_col, support),
            f1,
        ], support

    flop_metrics, flop_count = compute_class_metrics(
        "true_neg", "false_neg", "false_pos"
    )
    hit_metrics, hit_count = compute_class_metrics("true_pos", "false_pos", "false_neg")
    metric_pairs = list(zip(flop_metrics, hit_metrics, strict=True))
    macro_avg = [(flop + hit) / 2 for flop, hit in metric_pairs]
    weighted_avg = [
        ratio_or_zero(flop * flop_count + hit * hit_count, flop_count + hit_count)
        for flop, hit in metric_pairs
    ]
    report_rows = [
        ("FLOP", *flop_metrics, flop_count),
        ("HIT", *hit_metrics, hit_count),
        ("macro avg", *macro_avg, flop_count + hit_count),
        ("weighted avg", *weighted_avg, flop_count + hit_count),
    ]
    report = F.stack(
        F.lit(len(report_rows)), *[F.lit(value) for row in report_rows for value in row]
    )
    columns = ["class_name", "precision_score", "recall_score", "f1_score", "support"]
    return confusion_matrix(predictions).select(report.alias(*columns))


def _count_by_threshold(predictions: DataFrame) -> DataFrame:
    """Count hits and flops at each distinct probability."""
    counts = [
        F.count_if(F.col("hit") == 1).alias("hits"),
        F.count_if(F.col("hit") == 0).alias("flops"),
    ]
    return predictions.groupBy(F.col("probability").alias("threshold")).agg(*counts)


def _with_cumulative_counts(counts_df: DataFrame) -> DataFrame:
    return with_running_totals(
        counts_df, [F.desc("threshold")], {"true_pos": "hits", "false_pos": "flops"}
    )


def roc_curve(predictions: DataFrame) -> DataFrame:
    """Return true and false positive counts and rates, using each distinct probability as a threshold."""
    counts_df, (hit_count, flop_count) = materialize_and_measure(
        _count_by_threshold(predictions), F.sum("hits"), F.sum("flops")
    )
    return _with_cumulative_counts(counts_df).select(
        "threshold",
        "true_pos",
        "false_pos",
        F.try_divide("true_pos", F.lit(hit_count)).alias("tpr"),
        F.try_divide("false_pos", F.lit(flop_count)).alias("fpr"),
    )


def roc_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with class counts and ``auc``, the probability that a hit outscores a flop (ties count half)."""
    concordant_pairs = F.sum(F.col("flops") * (F.col("true_pos") - F.col("hits") / 2))
    return _with_cumulative_counts(materialize(_count_by_threshold(predictions))).agg(
        F.coalesce(F.sum("hits"), F.lit(0)).alias("hit_count"),
        F.coalesce(F.sum("flops"), F.lit(0)).alias("flop_count"),
        F.try_divide(
            concordant_pairs, F.sum("hits").cast("double") * F.sum("flops")
        ).alias("auc"),
    )


def regression_measures(actual: Column, predicted: Column) -> dict[str, Column]:
    """Build regression metric aggregates over rows with a non-null ``actual``. R squared is null if it is constant."""
    error = predicted - actual
    mse = F.avg(error * error)
    variance = F.var_pop(actual)
    return {
        "case_count": F.count(actual),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "target_variance": variance,
        "r2": 1 - F.try_divide(mse, variance),
    }


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``regression_measures`` of ``predicted_rating`` against ``avg_rating``."""
    metrics = regression_measures(F.col("avg_rating"), F.col("predicted_rating"))
    return predictions.agg(*[metric.alias(name) for name, metric in metrics.items()])
