"""Hit and flop labels. A movie is a hit if both its mean rating and its rating count are at or above the median."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.numbers import percent
from reelforge.operators.core.quantiles import exact_quantiles

# The relative rank error of an estimated threshold is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


class Thresholds(NamedTuple):
    """The minimum mean rating and rating count for a hit; ``None`` if no movie was rated."""

    rating_threshold: float | None
    count_threshold: float | None

    def columns(self) -> list[Column]:
        """Return both thresholds as literal columns."""
        return [
            F.lit(value).cast("double").alias(name)
            for name, value in self._asdict().items()
        ]


def hit_thresholds(stats: DataFrame, share: float = 0.5) -> Thresholds:
    """Compute exact quantiles (medians by default) of ``avg_rating`` and ``rating_count`` over all rated movies."""
    return Thresholds(*exact_quantiles(stats, ["avg_rating", "rating_count"], share))


def estimate_thresholds(stats: DataFrame) -> DataFrame:
    """Return one row with the movie count and both medians, estimated in a single pass with mergeable sketches."""
    return stats.agg(
        F.count("*").alias("movie_count"),
        F.percentile_approx("avg_rating", 0.5, _SKETCH_ACCURACY).alias(
            "rating_threshold"
        ),
        F.percentile_approx("rating_count", 0.5, _SKETCH_ACCURACY)
        .cast("double")
        .alias("count_threshold"),
    )


def label_hits(stats: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``hit``: 1 if both the mean rating and the rating count meet their thresholds, otherwise 0."""
    min_rating, min_count = map(F.lit, thresholds)
    is_hit = (F.col("avg_rating") >= min_rating) & (F.col("rating_count") >= min_count)
    return stats.withColumn("hit", F.when(is_hit, 1).otherwise(0))


def class_balance(labelled: DataFrame) -> DataFrame:
    """Return one row with the counts and percentages of hits and flops."""
    counts = labelled.agg(
        F.count("*").alias("movie_count"),
        F.count_if(F.col("hit") == 1).alias("hit_count"),
        F.count_if(F.col("hit") == 0).alias("flop_count"),
    )
    return counts.withColumns(
        {
            f"{name}_pct": percent(f"{name}_count", "movie_count")
            for name in ("hit", "flop")
        }
    )
