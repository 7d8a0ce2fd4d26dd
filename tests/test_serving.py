"""Tests for saved indexes, and for serving state against a full rebuild. Titles and requests are synthetic."""

from __future__ import annotations

import re
import shutil

import pytest
from pyspark.sql import functions as F

from reelforge import settings
from reelforge.plans.definitions import sql_definitions
from reelforge.sources.indexes import BucketedTable
from tests.odd_tables import at, generate_edge_case_rows
from tests.support import (
    assert_rows,
    recorded_plans,
    session_settings,
    write_tables,
)

SQL_DEFINITIONS = sql_definitions()


@pytest.fixture
def buckets_shown(spark):
    """Force bucketed scans. Spark prunes buckets in any scan, but only reports it in the plan for bucketed scans."""
    with session_settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        yield


def write_selected_tables(tmp_path, *table_names: str) -> str:
    return write_tables(
        tmp_path, **{name: generate_edge_case_rows()[name] for name in table_names}
    )


def count_scanned_buckets(plans: list[str], column: str) -> tuple[int, int]:
    """Return (max buckets read by one scan, total buckets) for the largest table containing the column."""
    scans = re.findall(
        rf"FileScan parquet .*\b{column}#.*SelectedBucketsCount: (\d+) out of (\d+)",
        "".join(plans),
    )
    return max((int(total), int(selected)) for selected, total in scans)[::-1]


def test_bucketed_lookup_prunes_for_few_keys_and_avoids_table_shuffle_for_many(
    spark, tmp_path, buckets_shown
):
    df = spark.range(6000).select(
        F.greatest("id", F.lit(2000)).cast("string").alias("name"), "id"
    )
    with session_settings(
        spark,
        {settings.BUCKET_ROWS.key: 500, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        table = BucketedTable.write(df, "name", str(tmp_path / "table"))
        with recorded_plans(spark) as plans:
            small_lookup_df = table.matching(
                df.filter("id IN (2500, 2600)")
            ).checkpoint()
        assert_rows(small_lookup_df, [("2500", 2500), ("2600", 2600)])
        assert count_scanned_buckets(plans, "name") == (2, 12)

        with recorded_plans(spark) as plans:
            large_lookup_df = table.matching(df.filter("id < 5000")).checkpoint()
        final_plan = plans[-1].partition("Initial Plan")[0]
        assert (
            large_lookup_df.count() == 5000
            and "Bucketed: true" in final_plan
            and final_plan.count("Exchange") <= 1
        )
    assert table.matching(df.limit(0)).isEmpty() and table.whole().count() == 6000
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]
