"""Resolves input tables by name across one or more directories."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.errors import MissingInputError
from reelforge.sources import files
from reelforge.sources.deliveries import read_lines
from reelforge.sources.schemas import TABLES

Folders = str | os.PathLike | Sequence[str]

# Overlapping runs and retries leave exact duplicates in these tables, so they are deduplicated by key on read.
_DEDUP_KEYS = {"enriched_movies": ["movie_id"], "scoring_requests": ["request_id"]}
# Tables written by ``write_table_group`` are stored as partitions of this directory.
_TABLE_GROUP_DIR = "tables"


def write_table_group(
    df: DataFrame, column: str, tables: dict[str, str], output_dir: str
) -> list[DataFrame]:
    """Overwrite one CSV table per ``column`` value in one pass and read them back. ``tables`` maps values to names."""
    table_name = F.coalesce(
        *[
            F.when(F.col(column) == value, f"{table}.csv")
            for value, table in tables.items()
        ]
    )
    output_df = df.drop(column)
    root = files.join_path(output_dir, _TABLE_GROUP_DIR)
    writer = df.select(*output_df.columns, table_name.alias("table")).write.partitionBy(
        "table"
    )
    files.replace_table(df.sparkSession, root, writer.options(**files.CSV_DIALECT).csv)

    def read_or_create_table(path: str) -> DataFrame:
        if files.exists(df.sparkSession, path):
            return files.read_csv(df.sparkSession, path, output_df.schema)
        return files.write_csv(output_df.limit(0), path)

    return [
        read_or_create_table(files.join_path(root, f"table={table}.csv"))
        for table in tables.values()
    ]


class Dataset:
    """Tables stored as ``NAME.parquet`` or ``NAME.csv`` (a file or directory), or written by ``write_table_group``.

    Directories are searched in order and the first match is used. Jobs write their output under the same
    names, so listing one job's output directory before the raw data overrides those tables for the next job.
    """

    def __init__(self, spark: SparkSession, folders: Folders):
        self.spark = spark
        self.folders = (
            [str(folders)]
            if isinstance(folders, (str, os.PathLike))
            else list(map(str, folders))
        )

    def reads_from(self, folder: str) -> bool:
        """Return whether ``folder`` is one of the input directories, comparing fully qualified paths."""
        return files.qualify_path(self.spark, folder) in {
            files.qualify_path(self.spark, path) for path in self.folders
        }

    def find(
        self, name: str, suffixes: Sequence[str] = (".parquet", ".csv")
    ) -> str | None:
        """Return the table's path, or ``None`` if it is missing."""
        subpaths = [name + suffix for suffix in suffixes] + [
            f"{_TABLE_GROUP_DIR}/table={name}.csv"
        ] * (".csv" in suffixes)
        paths = (
            files.join_path(folder, subpath)
            for folder in self.folders
            for subpath in subpaths
        )
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def path(self, name: str, suffixes: Sequence[str] = (".parquet", ".csv")) -> str:
        """Return the table's path, or raise ``MissingInputError`` if it is missing."""
        path = self.find(name, suffixes)
        if path is None:
            raise MissingInputError(
                f"The table '{name}' is not in {' or '.join(self.folders)}."
            )
        return path

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the table with its declared schema, optionally selecting only ``columns``."""
        path = self.path(name)
        if path.endswith(".csv"):
            df = files.read_csv(self.spark, path, TABLES[name])
        else:
            df = self.spark.read.schema(TABLES[name]).parquet(path)
        if name in _DEDUP_KEYS:
            df = df.dropDuplicates(_DEDUP_KEYS[name])
        return df.select(*columns) if columns else df

    def require_columns(self, name: str, columns: list[str]) -> None:
        """Raise ``MissingInputError`` unless the table's underlying files contain these columns."""
        path = self.path(name)
        actual_columns = files.read_column_names(self.spark, path)
        if path.endswith(".csv"):
            actual_columns = self.table(name).columns[: len(actual_columns)]
        files.require_columns(actual_columns, columns, f"The table '{name}'")

    def is_readable(self, name: str) -> bool:
        """Return whether the table exists and its files can be opened."""
        try:
            return bool(files.read_column_names(self.spark, self.path(name)))
        except (MissingInputError, *files.READ_ERRORS):
            return False

    def optional(self, name: str) -> DataFrame | None:
        """Read the table, or return ``None`` if it is missing."""
        return self.table(name) if self.find(name) else None

    def delivery(self, name: str) -> DataFrame:
        """Read a delivery's raw lines from ``NAME.parquet`` or from a ``NAME`` directory of CSV files."""
        path = self.path(name, (".parquet", ""))
        return (
            self.table(name)
            if path.endswith(".parquet")
            else read_lines(self.spark, path)
        )

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @property
    def enriched(self) -> DataFrame:
        return self.table("enriched_movies")

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def holdout(self) -> DataFrame:
        return self.table("holdout_ratings")

    @property
    def provider_hits(self) -> DataFrame:
        return self.table("provider_hits")

    @property
    def provider_details(self) -> DataFrame:
        return self.table("provider_details")

    @property
    def search_requests(self) -> DataFrame:
        return self.table("search_requests")

    @property
    def scoring_requests(self) -> DataFrame:
        return self.table("scoring_requests")
