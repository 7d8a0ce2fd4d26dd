"""Exact quantiles for columns of any cardinality."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.functions.numbers import or_default
from reelforge.operators.core.ranking import with_running_totals
from reelforge.runtime import local_table, materialize
from reelforge.settings import QUANTILE_BINS


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probability: float = 0.5
) -> list[float | None]:
    """Return each column's interpolated quantile (the median by default), or ``None`` if it has no values.

    Values are aggregated into a histogram first, so skewed values add no cost beyond the count. Spark's
    ``percentile`` sorts in a single task, so it is only used for small histograms; large ones use a distributed sort.
    """
    max_bins = QUANTILE_BINS.of(rows.sparkSession)
    values = F.array(*[F.col(name).cast("double") for name in columns])
    histogram = (
        rows.select(F.posexplode(values).alias("column", "value"))
        .dropna()
        .groupBy("column", "value")
        .count()
    )
    capped = (
        histogram.limit(max_bins + 1)
        .groupBy("column")
        .agg(
            F.percentile("value", probability, F.col("count")).alias("quantile"),
            F.count("*").alias("bins"),
        )
        .collect()
    )
    results = (
        capped
        if sum(row.bins for row in capped) <= max_bins
        else _interpolate_quantiles(histogram, probability).collect()
    )
    quantiles = {row.column: row.quantile for row in results}
    return [quantiles.get(index) for index in range(len(columns))]


def _interpolate_quantiles(histogram: DataFrame, probability: float) -> DataFrame:
    """Compute each column's quantile by linear interpolation between the bins on either side of its position."""
    histogram = materialize(histogram)
    bounds, offset = [], 0
    for col_index, count in sorted(histogram.groupBy("column").sum("count").collect()):
        position = probability * (count - 1)
        bounds.append(
            (
                col_index,
                offset + math.floor(position),
                offset + math.ceil(position),
                position % 1,
            )
        )
        offset += count
    bounds_df = local_table(
        histogram.sparkSession,
        bounds,
        "column int, low long, high long, fraction double",
    )
    return (
        with_running_totals(histogram, ["column", "value"], {"end": "count"})
        .join(F.broadcast(bounds_df), "column")
        .filter(
            (F.col("end") > F.col("low"))
            & (F.col("end") - F.col("count") <= F.col("high"))
        )
        .groupBy("column", "fraction")
        .agg(
            (
                F.min("value") + F.col("fraction") * (F.max("value") - F.min("value"))
            ).alias("quantile")
        )
    )


def fill_with_medians(
    rows: DataFrame, columns: Sequence[str], fallback: float | None = None
) -> DataFrame:
    """Fill each column's nulls with its exact median, or with ``fallback`` if the column has no values."""
    fill_values = [
        fallback if median is None else median
        for median in exact_quantiles(rows, columns)
    ]
    return rows.withColumns(
        {
            name: or_default(name, value)
            for name, value in zip(columns, fill_values, strict=True)
        }
    )
