"""Incremental Parquet tables with idempotent writes across runs and micro-batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.core.joins import apply_bloom_filter
from reelforge.runtime import (
    local_table,
    materialize,
    materialize_and_measure,
    stored_size,
)
from reelforge.sources import files
from reelforge.sources.key_ledger import KeyLedger
from reelforge.sources.row_tally import tallied_rows

_STATE, _TALLY = "state.json", "tally.json"
# Parquet readers skip this directory because of the leading underscore.
_LEDGER = "_keys"
_FILE_BYTES = 128 << 20


@dataclass
class KeyedTable:
    """An append-only Parquet table with one row per ``key``.

    The table itself tracks progress: after an interrupted append, ``missing`` returns exactly the rows that were
    not written. It is validated against its ``KeyLedger`` once per run, which opens only the files added since the
    last validation. After that, each batch reads only the few ledger files that overlap its key range,
    regardless of how many batches and runs preceded it.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    _ledger: KeyLedger | None = field(default=None, init=False)

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist."""
        if not files.exists(self.spark, self.path):
            return local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def missing(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key and drop existing keys. A Bloom filter avoids shuffling most unrelated keys."""
        df, (min_key, max_key) = materialize_and_measure(
            df.dropDuplicates([self.key]), F.min(self.key), F.max(self.key)
        )
        if min_key is None or not files.exists(self.spark, self.path):
            return df
        self._ledger = self._ledger or self._checked_ledger()
        if not (paths := self._ledger.files_between(min_key, max_key)):
            return df
        existing_keys = self._ledger.read(paths).filter(
            F.col(self.key).between(min_key, max_key)
        )
        return materialize(
            df.join(
                apply_bloom_filter(existing_keys, df, self.key).hint("merge"),
                self.key,
                "left_anti",
            )
        )

    def append(self, df: DataFrame) -> None:
        """Append rows in as few files as their size allows. Their keys must be new; see ``missing``."""
        df = materialize(df)
        if stored_size(df).rows or not files.exists(self.spark, self.path):
            df.coalesce(stored_size(df).bytes // _FILE_BYTES + 1).write.mode(
                "append"
            ).parquet(self.path)
            if self._ledger:
                self._ledger.add(df)

    def start_with(self, df: DataFrame | None) -> None:
        """Seed the table from ``df``, if given, skipping keys that already exist."""
        if df is not None:
            new_df = self.missing(df)
            if stored_size(new_df).rows:
                self.append(new_df)

    def _checked_ledger(self) -> KeyLedger:
        df = self.read()
        ledger_dir = files.join_path(self.path, _LEDGER)
        n_rows = tallied_rows(df, self.path, files.join_path(ledger_dir, _TALLY))
        return KeyLedger.open(df.select(self.key), n_rows, ledger_dir)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table: a snapshot plus the changes from later micro-batches, combined by ``merge``.

    A batch writes only its own changes, so its cost does not grow with the table. Every
    ``snapshot_every`` batches, the changes are compacted into a new snapshot. A small state file lists
    the current parts and the last batch ID. It is replaced only after a part is fully written, so a replayed
    batch is never applied twice. The rows passed to ``merge`` include a ``batch`` column.

    A run deletes the parts it wrote one snapshot after they are superseded, which gives
    in-flight readers time to finish.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 16
    _written: set[str] = field(default_factory=set, init=False)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.merge(self._stored(self._state()["parts"]))

    def is_started(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._state()["parts"])

    def start_with(self, df: DataFrame) -> None:
        """Write ``df`` as a snapshot that replaces all previous batches. Later batches are merged on top of it."""
        self._write(df, "snapshot", self._state()["batch"], [])

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of changes into the table."""
        state = self._state()
        if batch_id <= state["batch"]:
            # Already committed. A stateful stream must still compute the batch to update its state store.
            changes.write.format("noop").mode("append").save()
        elif (batch_id + 1) % self.snapshot_every:
            self._write(changes, "changes", batch_id, state["parts"])
        else:
            stale_parts = self._written.difference(state["parts"])
            merged = self.merge(
                self._stored(state["parts"]).unionByName(
                    _with_batch_id(changes, batch_id)
                )
            )
            self._write(merged, "snapshot", batch_id, [])
            for part in stale_parts:
                files.remove_temp_folder(self.spark, files.join_path(self.path, part))
                self._written.remove(part)

    def _write(
        self, df: DataFrame, part_type: str, batch_id: int, previous_parts: list[str]
    ) -> None:
        part = f"{part_type}_{batch_id}_{uuid.uuid4().hex[:8]}"
        _with_batch_id(df, batch_id).write.parquet(files.join_path(self.path, part))
        self._written.add(part)
        state = {"batch": batch_id, "parts": [*previous_parts, part]}
        files.replace_json(self.spark, files.join_path(self.path, _STATE), state)

    def _state(self) -> dict:
        path = files.join_path(self.path, _STATE)
        return (
            files.read_json(self.spark, path)
            if files.exists(self.spark, path)
            else {"batch": -1, "parts": []}
        )

    def _stored(self, parts: list[str]) -> DataFrame:
        schema = f"{self.schema}, batch long"
        paths = [files.join_path(self.path, part) for part in parts]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if parts
            else local_table(self.spark, [], schema)
        )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(batch_id).cast("long"))
