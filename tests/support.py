"""Helpers shared by the tests."""

from __future__ import annotations

import json
import math
import os
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelforge import settings
from reelforge.runtime import build_session
from reelforge.sources.schemas import TABLES

# Low thresholds force small test tables to use the query plans intended for large tables.
LARGE_TABLE_CONFIG = {
    settings.BROADCAST_BYTES.key: 0,
    settings.ROWS_PER_KEY.key: 7,
    settings.QUANTILE_BINS.key: 3,
    settings.TILE_ROWS.key: 30,
    settings.TILE_CELLS.key: 400,
    settings.JOIN_FAN_OUT.key: 3,
    settings.GRID_COPIES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
}


def get_spark_session() -> SparkSession:
    """Return the SparkSession shared by all tests."""
    local_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    session = build_session(local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def session_settings(spark: SparkSession, values: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recorded_plans(spark: SparkSession):
    """Yield a list that captures the physical plan of every DataFrame checkpointed within the block."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    full_plan_conf = {"spark.sql.maxMetadataStringLength": 1000}
    with patch.object(df_class, "checkpoint", checkpoint_spy), session_settings(
        spark, full_plan_conf
    ):
        yield plans


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write one Parquet file using the table's declared schema. Missing trailing fields are written as null."""
    schema = StructType.fromDDL(TABLES[table])
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table as Parquet using its declared schema and return the dataset directory."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple):
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual: DataFrame, expected) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = [
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


@contextmanager
def sql_tables(folder: str):
    """Yield a DuckDB connection with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        yield conn


def run_duckdb_query(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB against the tables in ``folder`` and return a pandas DataFrame."""
    with sql_tables(folder) as conn:
        return conn.sql(sql).df()


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that the columns and rows match the DuckDB result of ``sql`` over the tables in ``folder``."""
    with sql_tables(folder) as conn:
        expected = conn.sql(sql)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def read_report(folder: str | Path, name: str):
    """Load a job's JSON metrics report from its output directory."""
    return json.loads((Path(folder) / f"{name}.json").read_text())


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC using the rank-sum formula."""
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def levenshtein(source: str, target: str) -> int:
    """Compute the Levenshtein edit distance using dynamic programming."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]
