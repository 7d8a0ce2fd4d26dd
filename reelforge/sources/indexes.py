"""Indexes that are built once and saved as bucketed Parquet tables, so that later lookups scan little data.

An index is a frozen dataclass of tables. Its lookup logic is written once, using ``prune_to_keys``, and works on
both a freshly computed index and one loaded from storage.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import Field, dataclass, field, fields
from functools import cached_property, partial
from typing import Any, Self

from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.core.joins import broadcast_if_small, lookup_join
from reelforge.runtime import materialize, run_concurrently, stored_size
from reelforge.settings import BUCKET_ROWS
from reelforge.sources import files

_MANIFEST = "index.json"
# Up to this many keys are pushed down to the scan, enabling bucket pruning and page skipping.
_MAX_PUSHDOWN_KEYS = 1000


@dataclass(frozen=True)
class BucketedTable:
    """A saved table that is bucketed and sorted by ``_digest``, the hash of its ``key`` column."""

    spark: SparkSession
    path: str
    schema: str
    key: str
    buckets: int

    @classmethod
    def write(
        cls, df: DataFrame, key: str, path: str, least_buckets: int = 1
    ) -> BucketedTable:
        """Write ``df`` to a new directory. A bucket skewed by a hot key is written by several tasks."""
        spark, df = df.sparkSession, materialize(df)
        path = files.qualify_path(spark, path)
        buckets = max(
            math.ceil(stored_size(df).rows / BUCKET_ROWS.of(spark)), least_buckets
        )
        buckets = min(
            buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        hashed_df = df.withColumn("_digest", F.xxhash64(key)).withColumn(
            "_bucket", F.pmod(F.hash("_digest"), buckets)
        )
        writer = hashed_df.hint("rebalance", "_bucket").drop("_bucket").write
        with _temp_table_name(spark) as name:
            writer.bucketBy(buckets, "_digest").sortBy("_digest").saveAsTable(
                name, "parquet", path=path
            )
        return cls(spark, path, _schema(df), key, buckets)

    @cached_property
    def _rows(self) -> DataFrame:
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        layout = f"CLUSTERED BY (_digest) SORTED BY (_digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema}, _digest long) USING parquet {layout}"
            )
            return self.spark.table(name)

    @cached_property
    def stored(self) -> DataFrame:
        """The full table, materialized on first access and then reused."""
        return materialize(self.whole())

    def whole(self) -> DataFrame:
        """Return all rows."""
        return self._rows.drop("_digest")

    def cogroup(self, other: DataFrame) -> PandasCogroupedOps:
        """Cogroup this table with ``other`` on a key of type long. Only ``other`` is shuffled."""
        hashed_df = other.withColumn("_digest", F.xxhash64(self.key)).repartition(
            self.buckets, "_digest"
        )
        return self._rows.groupBy("_digest").cogroup(
            hashed_df.toDF(*hashed_df.columns).groupBy("_digest")
        )

    def matching(self, query_df: DataFrame) -> DataFrame:
        """Return rows whose key is in ``query_df``, or all rows if there is one bucket. Never shuffles the table."""
        if self.buckets == 1:
            return self.stored
        digest = F.xxhash64(F.col(self.key).cast(self._rows.schema[self.key].dataType))
        digests_df = materialize(query_df.select(digest.alias("_digest")).distinct())
        if stored_size(digests_df).rows > _MAX_PUSHDOWN_KEYS:
            return self._rows.join(
                broadcast_if_small(digests_df), "_digest", "left_semi"
            ).drop("_digest")
        digests = ", ".join(f"{digest}L" for (digest,) in digests_df.collect())
        return self._rows.where(f"_digest IN ({digests})" if digests else "false").drop(
            "_digest"
        )


Table = DataFrame | BucketedTable


def prune_to_keys(table: Table, query_df: DataFrame) -> DataFrame:
    """Return a superset of the index table rows that match ``query_df`` on the join key."""
    return table.matching(query_df) if isinstance(table, BucketedTable) else table


def read_all_rows(table: Table) -> DataFrame:
    """Return all rows of an index table."""
    return table.stored if isinstance(table, BucketedTable) else table


def index_join(
    query_df: DataFrame,
    table: Table,
    key: str,
    how: str = "inner",
    expensive: bool = False,
) -> DataFrame:
    """Run a ``lookup_join`` against an index table. A saved table is first pruned to the keys in ``query_df``."""
    if expensive and isinstance(table, BucketedTable) and table.buckets > 1:
        query_df = materialize(query_df)
    return lookup_join(query_df, prune_to_keys(table, query_df), key, how, expensive)


def keyed_by(column: str | None) -> Any:
    """Declare a table field of an ``Index`` and its lookup key. Use ``None`` if it is only read in full."""
    return field(metadata={"key": column})


def nested_index(index_cls: type[Index]) -> Any:
    """Declare a nested index field of an ``Index``."""
    return field(metadata={"kind": index_cls})


class Index:
    """Base class that persists dataclasses of ``keyed_by`` tables, ``nested_index`` fields and plain values."""

    def save(self, spark: SparkSession, index_dir: str) -> None:
        """Write all fields concurrently to a new directory."""
        index_dir = files.qualify_path(spark, index_dir)

        def save_field(spec: Field) -> tuple[str, Any]:
            value = getattr(self, spec.name)
            path = files.join_path(index_dir, spec.name)
            if value is None or not spec.metadata:
                return spec.name, value
            if "kind" in spec.metadata:
                value.save(spark, path)
                return spec.name, {}
            if key := spec.metadata["key"]:
                return spec.name, {
                    "schema": _schema(value),
                    "buckets": BucketedTable.write(value, key, path).buckets,
                }
            value.write.parquet(path)
            return spec.name, {"schema": _schema(value)}

        manifest = dict(
            run_concurrently(
                spark, *[partial(save_field, spec) for spec in fields(self)]
            )
        )
        files.write_json(spark, files.join_path(index_dir, _MANIFEST), manifest)

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> Self:
        """Load an index written by ``save``. Tables are not read until they are queried."""
        index_dir = files.qualify_path(spark, index_dir)
        manifest = files.read_json(spark, files.join_path(index_dir, _MANIFEST))

        def load_field(spec: Field) -> Any:
            value = manifest[spec.name]
            path = files.join_path(index_dir, spec.name)
            if value is None or not spec.metadata:
                return value
            if "kind" in spec.metadata:
                return spec.metadata["kind"].load(spark, path)
            if key := spec.metadata["key"]:
                return BucketedTable(spark, path, key=key, **value)
            return spark.read.schema(value["schema"]).parquet(path)

        return cls(*map(load_field, fields(cls)))


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
    """
    name = f"reelforge_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
