"""Pairwise search within groups of any size, partitioned into tiles that each fit in one task.

Some searches cannot be expressed as an equi-join without emitting a row for every pair in a group.
This module shards both sides of each group instead. A tile pairs one probe shard with one entry shard.
Its task searches the entries and returns only each probe's best matches, which the caller merges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.core.joins import lookup_join
from reelforge.operators.core.parcels import (
    coalesce_batches,
    deserialise_blobs,
    serialise_table,
)
from reelforge.runtime import materialize_and_measure, register_pickle_by_value
from reelforge.settings import TILE_ROWS

register_pickle_by_value(__name__)

# Split small groups further until there are this many tiles per core overall, or a tile is this fraction of a full one.
_TILES_PER_CORE, _SMALLEST_SHARE = 2, 0.01
_SHARD_KEY_COLUMNS = ["group", "shard", "probe_shards", "entry_shards"]
# Above this limit, each task processes several tiles sequentially.
MAX_TASKS = 200_000


def compute_tile_count(spark: SparkSession, workload: float) -> int:
    """Round ``workload`` (in full tiles) up to a multiple of the core count, so no core is idle in the last wave."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(workload / cores), 1)


def by_tile(rows: DataFrame, tasks: int, *groups: str) -> GroupedData:
    """Group rows by ``groups`` and ``tile``, assigning tiles round-robin to ``tasks`` partitions.

    Tiles are few and expensive, so hash partitioning would leave some tasks idle and give others several tiles.
    """
    partition_id = F.pmod(
        F.hash(F.lit(0), *groups) + F.col("tile").cast("long"), F.lit(tasks)
    ).cast("int")
    # Fresh attribute IDs let both sides of a cogroup derive from the same DataFrame.
    assigned_df = rows.select("*", partition_id).toDF(*rows.columns, "task")
    return assigned_df.repartitionById(tasks, "task").groupBy("task", "tile", *groups)


def search_in_tiles(
    probes: DataFrame,
    entries: DataFrame,
    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    weight: Column | None = None,
    blob_sort_col: str | None = None,
) -> DataFrame:
    """Run ``search(probes, entries)`` per tile, covering every probe-entry pair within a ``group`` exactly once.

    Both inputs must have a non-null ``group`` column and distinct rows, and both are read twice. ``weight``
    is a row's cost relative to a typical row, so that tiles of long strings hold fewer rows.
    If ``blob_sort_col`` is given, rows are sorted by it, replicated as blobs, and reach ``search`` without ``group``.
    """
    spark = probes.sparkSession
    shard_counts, (num_tiles, workload) = materialize_and_measure(
        _compute_shard_counts(probes, entries, F.lit(1) if weight is None else weight),
        F.sum(F.col("probe_shards") * F.col("entry_shards")),
        F.sum("work"),
    )
    num_tasks = min(
        num_tiles or 1,
        _TILES_PER_CORE * spark.sparkContext.defaultParallelism + int(workload or 0),
        MAX_TASKS,
    )

    def replicate_to_tiles(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        shard = F.pmod(F.xxhash64(*rows.columns), F.col(f"{side}_shards"))
        sharded_df = lookup_join(rows, shard_counts, "group").select(
            *rows.columns, shard.alias("shard"), *_SHARD_KEY_COLUMNS[2:]
        )
        if blob_sort_col:
            blob_schema = sharded_df.select(
                *_SHARD_KEY_COLUMNS, F.lit(None).cast("binary").alias("parcel")
            ).schema
            sharded_df = sharded_df.mapInArrow(
                partial(_serialise_shards, order=blob_sort_col), blob_schema
            )
        sharded_df = sharded_df.withColumns(
            {
                f"{side}_shard": F.col("shard"),
                f"{other_side}_shard": F.explode(
                    F.sequence(F.lit(0), F.col(f"{other_side}_shards") - 1)
                ),
            }
        )
        tile = F.col("probe_shard") * F.col("entry_shards") + F.col("entry_shard")
        shuffle_cols = ["group", "parcel"] if blob_sort_col else rows.columns
        return by_tile(
            sharded_df.select(*shuffle_cols, tile.alias("tile")), num_tasks, "group"
        )

    def search_tile(
        tile_probes: pd.DataFrame, tile_entries: pd.DataFrame
    ) -> pd.DataFrame:
        if tile_probes.empty or tile_entries.empty:
            return pd.DataFrame()
        return search(
            *[
                _deserialise_to_pandas(pdf) if blob_sort_col else pdf
                for pdf in (tile_probes, tile_entries)
            ]
        )

    return (
        replicate_to_tiles(probes, "probe", "entry")
        .cogroup(replicate_to_tiles(entries, "entry", "probe"))
        .applyInPandas(search_tile, schema)
    )


def _serialise_shards(
    batches: Iterator[pa.RecordBatch], order: str
) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches):
        table = table.combine_chunks().sort_by(
            [(name, "ascending") for name in ("group", "shard", order)]
        )
        shard_keys, payload = table.select(_SHARD_KEY_COLUMNS), table.drop_columns(
            _SHARD_KEY_COLUMNS
        )
        offsets = np.flatnonzero(~shard_keys.to_pandas(use_threads=False).duplicated())
        blobs = [
            serialise_table(payload[start:end])
            for start, end in pairwise([*offsets, len(table)])
        ]
        yield from shard_keys.take(offsets).append_column(
            "parcel", pa.array(blobs)
        ).to_batches()


def _deserialise_to_pandas(blobs: pd.DataFrame) -> pd.DataFrame:
    return deserialise_blobs(pa.table({"parcel": blobs["parcel"]})).to_pandas(
        use_threads=False
    )


def _compute_shard_counts(
    probes: DataFrame, entries: DataFrame, weight: Column
) -> DataFrame:
    """Return each side's shard count and the workload, in full tiles, for every group present in both inputs."""
    spark = probes.sparkSession
    row_load = weight / TILE_ROWS.of(spark)
    group_loads = (
        probes.select("group", row_load.alias("probes"))
        .unionByName(
            entries.select("group", row_load.alias("entries")), allowMissingColumns=True
        )
        .groupBy("group")
        .agg(F.sum("probes").alias("probes"), F.sum("entries").alias("entries"))
        .dropna()
    )
    workload = F.col("probes") * F.col("entries")
    group_loads, (total_workload,) = materialize_and_measure(
        group_loads, F.sum(workload)
    )
    cores = spark.sparkContext.defaultParallelism
    target_tiles = F.least(
        F.lit(cores), _TILES_PER_CORE * cores * workload / (total_workload or 1)
    )
    shards_for_parallelism = F.least(
        target_tiles / F.ceil("entries"), workload / _SMALLEST_SHARE
    )
    return group_loads.select(
        "group",
        F.ceil(F.greatest("probes", shards_for_parallelism)).alias("probe_shards"),
        F.ceil("entries").alias("entry_shards"),
        workload.alias("work"),
    )
