"""Build a globally sorted index of captures with an external merge sort.

Each task sorts its captures into a run, and the runs are materialized. Spark range-partitions them into
partitions of bounded size, and within each a loser tree merges the slices of all runs. Partitioning uses the
full sort key, so a skewed URL, even one with a third of all captures, spreads over as many partitions as needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm.urls import build_url_sort_key
from reelforge.operators.core.joins import lookup_join
from reelforge.runtime import local_table, materialize, stored_size


def index_captures(captures: DataFrame, range_rows: int = 100_000) -> DataFrame:
    """Add ``url_key`` and a 1-based index ``position`` to the captures from ``warc.read_archives``.

    Captures are ordered by URL key, capture time, page id (nulls first), then archive file and offset. A null
    URL gets an empty key. Each merge task holds about ``range_rows`` captures in memory, so drop payloads first.
    """
    spark = captures.sparkSession
    keyed = captures.drop("position").withColumn("url_key", build_url_sort_key("url"))
    sort_keys = {
        "url_key": "url_key",
        "micros": f"nvl(unix_micros(captured_at), {-(2**63)})",
        "page": f"nvl(page_id, {-(2**63)})",
        "file": "nvl(file, '')",
        "offset": "nvl(offset, 0)",
    }
    entries = keyed.selectExpr(
        "struct(*) AS capture",
        *[f"{expr} AS {name}" for name, expr in sort_keys.items()],
    )
    id_columns = {
        "run": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    runs = materialize(entries.sortWithinPartitions(*sort_keys).withColumns(id_columns))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            table = pa.Table.from_batches(input_batches)
            rows = zip(
                *[table[name].to_pylist() for name in [*sort_keys, "run"]],
                range(len(table)),
                strict=True,
            )
            slices = [list(run) for _, run in groupby(rows, key=lambda row: row[-2])]
            yield from table.select(["capture"]).take(
                [row[-1] for row in merge_runs(slices)]
            ).to_batches()

    n_ranges = max(
        math.ceil(stored_size(runs).rows / range_rows),
        spark.sparkContext.defaultParallelism,
    )
    ranges = runs.repartitionByRange(n_ranges, *sort_keys).sortWithinPartitions("place")
    merged = materialize(
        ranges.mapInArrow(merge_partition, runs.select("capture").schema).withColumns(
            id_columns
        )
    )

    partition_stats = sorted(
        merged.groupBy("run").agg(F.min("place"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (run, start - first_id)
        for (run, first_id, _), start in zip(partition_stats, starts, strict=False)
    ]
    with_offsets = merged.join(
        F.broadcast(local_table(spark, offsets, "run int, shift long")), "run"
    )
    return with_offsets.selectExpr("capture.*", "place + shift AS position")


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add each capture's 1-based sequence number within its URL (``capture_no``) and the URL's ``n_captures``."""
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    captures = index.drop("capture_no", "n_captures").select(
        "url_key", F.struct("*").alias("capture")
    )
    joined = lookup_join(captures, url_stats, "url_key", counts="n_captures")
    return joined.selectExpr(
        "capture.*", "capture.position - first + 1 AS capture_no", "n_captures"
    )


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge k sorted runs with a loser tree (Knuth, volume 3, section 5.4.1), using log k comparisons per item.

    Run r is leaf k + r, and each internal node stores the run that lost the comparison there. When the winner
    advances to its next item, only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs] or [iter(())]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(heads)

    def precedes(run: int, other: int) -> bool:
        return heads[other] is None or (
            heads[run] is not None and heads[run] < heads[other]
        )

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = k + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
