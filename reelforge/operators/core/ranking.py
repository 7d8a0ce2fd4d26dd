"""Top-k selection, plus global row numbers and running totals that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelforge.functions.numbers import round_for_ranking
from reelforge.runtime import local_table, materialize

Order = Sequence[Column | str]


def score_desc_order(
    score: Column | str, *tiebreakers: Column | str
) -> list[Column | str]:
    """Return sort keys: descending score, rounded to ignore floating-point noise, then ``tiebreakers``."""
    return [round_for_ranking(score).desc(), *tiebreakers]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col`` if given.

    Spark limits each group to ``k`` rows per input partition before the shuffle (for ``k`` up to
    1,000), so a skewed group costs its task no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(rank_col or "_rank", row_number).filter(
        F.col(rank_col or "_rank") <= k
    )
    return top_df if rank_col else top_df.drop("_rank")


def top_overall(df: DataFrame, order: Order, k: int, rank_col: str) -> DataFrame:
    """Return the global top ``k`` rows with a 1-based rank. The unpartitioned window only processes those rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def with_row_number(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers beginning at ``start``. ``order`` must have no ties."""
    sorted_df = _range_partition_and_sort(df, order)
    offsets = []
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets.append((partition_id, start - first_position))
        start += row_count
    offsets_df = local_table(df.sparkSession, offsets, "_range int, _shift long")
    row_number = F.col("_position") + F.col("_shift")
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_totals(
    df: DataFrame, order: Order, totals: dict[str, str]
) -> DataFrame:
    """Add running totals that include the current row. ``totals`` maps output names to the count columns to sum."""
    sorted_df = _range_partition_and_sort(df, order)
    offsets, prefix_sums = [], [0] * len(totals)
    for partition_id, *subtotals in sorted(
        sorted_df.groupBy("_range").sum(*totals.values()).collect()
    ):
        offsets.append((partition_id, prefix_sums))
        prefix_sums = [
            acc + subtotal for acc, subtotal in zip(prefix_sums, subtotals, strict=True)
        ]
    offsets_df = local_table(
        df.sparkSession, offsets, "_range int, _before array<long>"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (F.col("_before")[index] + F.sum(input_col).over(window)).alias(output_col)
        for index, (output_col, input_col) in enumerate(totals.items())
    ]
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, *running_totals
    )


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort rows, adding partition IDs and positions so callers can aggregate per partition.

    Range boundaries are sampled, so the result is materialised to stop a retry from choosing different ones.
    """
    metadata_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(metadata_cols))
