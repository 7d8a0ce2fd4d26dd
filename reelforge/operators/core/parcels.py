"""Serialises narrow rows into compressed columnar blobs, grouped by tile, to reduce shuffle cost.

Shuffling such rows individually uses several times the disk space, and each row must be sorted after the shuffle.

A *keyed* blob holds non-null numeric columns sorted by an integer key. The key is delta-encoded, and ``traits``
(columns that are functionally dependent on the key) are stored once per key.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelforge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BLOB_SCHEMA = "tile long, parcel binary"
_ROWS_AT_ONCE, _BYTES_AT_ONCE = 1 << 20, 1 << 26
_STEPS, _ONCE = "steps", "once"


def serialise_by_tile(df: DataFrame, key: str | None = None) -> DataFrame:
    """Serialise rows by ``tile`` into blobs with ``BLOB_SCHEMA``. If ``key`` is given, use the keyed encoding."""
    return df.mapInArrow(partial(dealt, key=key), BLOB_SCHEMA)


def dealt(
    batches: Iterable[pa.RecordBatch],
    key: str | None = None,
    traits: Collection[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Serialise one partition's batches into per-tile blobs for ``serialise_by_tile``."""
    for table in coalesce_batches(batches):
        table = table.take(table[key].to_numpy().argsort()) if key else table
        payload = table.drop_columns("tile").combine_chunks()
        for tile, indices in group_indices_by_tile(table["tile"].to_numpy()):
            yield build_blob_batch(tile, payload.take(indices), key, traits)


def group_indices_by_tile(tiles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct tile ID with its row indices in ascending order."""
    sort_indices = tiles.argsort(stable=True)
    tile_ids, offsets = np.unique(tiles[sort_indices], return_index=True)
    return zip(tile_ids.tolist(), np.split(sort_indices, offsets)[1:], strict=True)


def build_blob_batch(
    tile: int, table: pa.Table, key: str | None = None, traits: Collection[str] = ()
) -> pa.RecordBatch:
    """Serialise a table into a single-row record batch with ``BLOB_SCHEMA``."""
    return pa.record_batch(
        {
            "tile": [tile],
            "parcel": [
                (
                    _serialise_keyed_table(table, key, traits)
                    if key
                    else serialise_table(table)
                )
            ],
        }
    )


def _serialise_keyed_table(table: pa.Table, key: str, traits: Collection[str]) -> bytes:
    deltas = np.diff(table[key].to_numpy(), prepend=0)
    is_repeat = np.append(False, deltas[1:] == 0)
    value_cols = table.drop_columns(key).column_names
    per_key = {
        f"{name}:{_ONCE}": pa.array(table[name].to_numpy(), mask=is_repeat)
        for name in value_cols
        if name in traits
    }
    per_row = {name: table[name] for name in value_cols if name not in traits}
    float_cols = [
        name for name, values in per_row.items() if pa.types.is_floating(values.type)
    ]
    return serialise_table(
        pa.table({f"{key}:{_STEPS}": deltas} | per_key | per_row), float_cols
    )


def serialise_table(table: pa.Table, byte_split_cols: Collection[str] = ()) -> bytes:
    """Serialise a table to zstd-compressed Parquet bytes. Strings compress best when sorted.

    Integer columns and ``byte_split_cols`` use the ``BYTE_STREAM_SPLIT`` encoding.
    """
    int_cols = [field.name for field in table.schema if pa.types.is_integer(field.type)]
    encodings = dict.fromkeys([*int_cols, *byte_split_cols], "BYTE_STREAM_SPLIT")
    encodings |= {
        field.name: "DELTA_BYTE_ARRAY"
        for field in table.schema
        if pa.types.is_string(field.type)
    }
    options = {
        "column_encoding": encodings,
        "use_dictionary": [
            name for name in table.column_names if name not in encodings
        ],
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **options,
    )
    return sink.getvalue().to_pybytes()


def iter_blob_tables(blobs: pa.Table | pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield one deserialised table per blob, decoding keyed blobs."""
    for blob in blobs["parcel"]:
        table = pq.ParquetFile(pa.BufferReader(blob.as_buffer())).read(
            use_threads=False
        )
        for index, (name, _, encoding) in enumerate(
            [stored_name.partition(":") for stored_name in table.column_names]
        ):
            if encoding in (_STEPS, _ONCE):
                decode = (
                    pc.cumulative_sum if encoding == _STEPS else pc.fill_null_forward
                )
                table = table.set_column(
                    index, name, decode(table.column(index).combine_chunks())
                )
        yield table


def deserialise_blobs(blobs: pa.Table) -> pa.Table:
    """Deserialise all blobs into a single table."""
    return pa.concat_tables(iter_blob_tables(blobs))


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer batches up to a row or byte threshold, so each tile has enough rows to amortise the blob overhead."""
    buffered, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffered.append(batch)
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= _ROWS_AT_ONCE or num_bytes >= _BYTES_AT_ONCE:
            yield pa.Table.from_batches(buffered)
            buffered, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffered)
