"""Tests for the core operators that distribute large and skewed inputs across tasks."""

from __future__ import annotations

import random
import time
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from reelforge import settings
from reelforge.errors import JobError
from reelforge.operators.core.joins import (
    lookup_join,
    apply_bloom_filter,
    sparse_left_join,
)
from reelforge.operators.core.quantiles import exact_quantiles
from reelforge.operators.core.ranking import (
    top_per_group,
    with_row_number,
    with_running_totals,
)
from reelforge.operators.core.tiles import search_in_tiles
from reelforge.runtime import (
    materialize,
    materialize_and_measure,
    shared_folder,
    stored_size,
)
from tests.support import LARGE_TABLE_CONFIG, assert_rows, session_settings


def test_materialize_checkpoints_to_shared_folder_and_records_size(spark):
    df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    materialized_df, (total,) = materialize_and_measure(df, F.sum("id"))
    assert (total, stored_size(materialized_df).rows) == (4950, 100)
    assert 100_000 < stored_size(materialized_df).bytes < 110_000
    assert materialize(materialized_df) is materialized_df

    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(urlparse(shared_folder(spark)).path)
    assert any(checkpoint_dir.iterdir())


def test_metrics_are_recomputed_after_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(1) or {}))
    monkeypatch.setattr("reelforge.runtime._OBSERVATION_SECONDS", 0.01)
    materialized_df, metrics = materialize_and_measure(spark.range(10), F.max("id"))
    assert (stored_size(materialized_df).rows, metrics) == (10, [9])


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_per_group(
        spark.range(100).withColumn("key", F.col("id") % 2),
        ["key"],
        [F.desc("id")],
        2,
        "place",
    )
    top_df.explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]
    assert_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_row_numbers_and_running_totals_span_partitions(spark, either_plan):
    df = spark.range(500).repartition(5)
    numbered_df = with_row_number(df, [F.desc("id")], "number", start=0)
    assert_rows(numbered_df, [(value, 499 - value) for value in range(500)])
    assert_rows(
        with_running_totals(df, ["id"], {"total": "id"}),
        enumerate(accumulate(range(500))),
    )


@pytest.mark.parametrize("share", [0.0, 0.5, 0.75])
def test_quantiles_interpolate_exactly(spark, either_plan, share):
    rng = random.Random(1)
    rows = [
        (rng.random(), rng.choice([1.0, 1.0, 2.0, 9.0, None]), None) for _ in range(200)
    ]
    quantiles = exact_quantiles(
        spark.createDataFrame(rows, "a double, b double, c double"),
        ["a", "b", "c"],
        share,
    )
    assert quantiles[:2] == pytest.approx(
        np.nanquantile(np.array(rows, float)[:, :2], share, axis=0)
    )
    assert quantiles[2] is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_native_join(spark, either_plan, how):
    keys = ["hot"] * 60 + [None] * 20 + ["rare", "unknown"]
    facts_df = spark.createDataFrame(
        [(key, number) for number, key in enumerate(keys)], "key string, number int"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("rare", 3), (None, 4)], "key string, value int"
    )
    assert_rows(
        lookup_join(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    facts_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2900, 0).otherwise(F.col("id"))
    )
    with session_settings(spark, LARGE_TABLE_CONFIG):
        joined_df = lookup_join(facts_df, spark.range(3000).toDF("key"), "key")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 1400


def test_tiled_search_visits_each_in_group_pair_once_with_bounded_tile_size(spark):
    def summarize_tile(probes, entries):
        return probes[["id"]].assign(
            met=entries["id"].sum(), size=max(len(probes), len(entries))
        )

    df = spark.range(300).withColumn("group", (F.col("id") < 10).cast("int"))
    with session_settings(spark, {settings.TILE_ROWS.key: 50}):
        result = search_in_tiles(
            df, df, summarize_tile, "id long, met long, size long"
        ).toPandas()
    assert (
        result.groupby("id")["met"].sum().tolist()
        == [sum(range(10))] * 10 + [sum(range(10, 300))] * 290
    )
    assert result["size"].max() < 80


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, either_plan
):
    keys_df = materialize(spark.range(0, 30_000, 3).withColumn("known", F.lit(True)))
    df = spark.range(30_000)
    candidate_ids = apply_bloom_filter(df, keys_df, "id").toPandas()["id"]
    assert (candidate_ids % 3 == 0).sum() == 10_000 and len(candidate_ids) < 10_400
    assert_rows(
        sparse_left_join(df, keys_df, "id").groupBy("known").count(),
        [(True, 10_000), (None, 20_000)],
    )


def test_sparse_left_join_skips_bloom_filter_that_would_saturate(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("reelforge.operators.core.joins._FULL_FILTER_KEYS", 2)
    with session_settings(spark, LARGE_TABLE_CONFIG):
        joined_df = sparse_left_join(
            spark.range(4), spark.range(3).withColumn("known", F.lit(True)), "id"
        )
        joined_df.explain()
        assert_rows(joined_df, [(0, True), (1, True), (2, True), (3, None)])
    assert "Union" not in capsys.readouterr().out


def test_size_estimates_do_not_compound_across_materialized_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert df._jdf.logicalPlan().stats().sizeInBytes() < 1 << 63
    assert_rows(df, [(0,), (1,), (2,)])
