"""Runs small Python helpers over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_OUTPUT_BATCH_SIZE = 1024


def make_batched_udf(
    prepare: Callable[[], Callable], schema: str
) -> Callable[..., Column]:
    """A column function. Each task calls ``prepare`` once, and applies what it returns to every row.

    Values leave their Arrow batch one row at a time, so a task holds only one decoded text.
    """
    kind = DataType.fromDDL(schema)
    arrow_kind = to_arrow_type(kind)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        function = prepare()
        for batch in batches:
            rows = zip(*batch, strict=True) if isinstance(batch, tuple) else zip(batch)
            yield pa.array(
                [function(*[value.as_py() for value in row]) for row in rows],
                arrow_kind,
            )

    return F.arrow_udf(apply, kind)


def map_partition_rows(
    rows: DataFrame, fold: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """What ``fold`` yields as the rows of each partition pass it in their order, one tuple at a time."""
    kind = DataType.fromDDL(schema)
    arrow_kind = to_arrow_type(kind)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passing = (row for batch in batches for row in zip(*batch.columns, strict=True))
        results = fold(tuple(value.as_py() for value in row) for row in passing)
        while some := list(islice(results, _OUTPUT_BATCH_SIZE)):
            yield pa.RecordBatch.from_struct_array(pa.array(some, arrow_kind))

    return rows.mapInArrow(apply, kind)
