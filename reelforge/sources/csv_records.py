"""Parallel reader for large CSV files with line breaks in quoted fields.

Spark reads a multiline file in one task, because a split cannot tell whether it starts inside quotes. However, a line
has only three possible quote state transitions: keep the state, ``flip`` it, or set it to a ``fixed`` value. The same
holds for a whole split, so transitions are composed within each split and then across the few splits of each file.
Only lines that belong to multiline records are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelforge.functions.csv_fields import is_well_formed, extract_raw_fields
from reelforge.operators.core.joins import lookup_join, sparse_left_join
from reelforge.operators.core.ranking import with_row_number
from reelforge.runtime import materialize

_OUTSIDE, _INSIDE = 0, 1


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each CSV record into a ``record`` column, skipping headers and blank lines.

    A record ends at a line feed outside quotes, and its trailing carriage return is stripped. A quote in an unquoted
    field is a literal. If a quoted field is never closed, every line from there on becomes a separate record.
    """
    lines = _read_numbered_lines(spark, path)
    span_lines = _find_multiline_spans(lines).withColumn(
        "number", F.explode(F.sequence("first", "last"))
    )
    lines = sparse_left_join(
        lines,
        span_lines.select(F.struct("file", "number").alias("line"), "first"),
        "line",
    )
    lines = lines.filter(F.coalesce("first", "number") > F.col("header"))
    texts = F.sort_array(F.collect_list(F.struct("number", "text")))["text"]
    multiline = (
        lines.filter("first IS NOT NULL")
        .groupBy("file", "first")
        .agg(F.array_join(texts, "\n").alias("text"))
    )
    single_line = lines.filter(F.col("first").isNull() & _has_content())
    return (
        single_line.select("text")
        .union(multiline.select("text"))
        .select(_strip_carriage_return().alias("record"))
    )


def _has_content() -> Column:
    return F.col("text").rlike(r"\S")


def _strip_carriage_return() -> Column:
    text = F.col("text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``text``, ``file``, ``split``, ``number`` and the file's ``header`` line number."""
    split_expr = "struct(xxhash64(_metadata.file_path) AS file, _metadata.file_block_start AS start) AS split"
    raw_lines = spark.read.text(path, lineSep="\n")
    lines = materialize(
        raw_lines.selectExpr(
            split_expr, "monotonically_increasing_id() AS id", "value AS text"
        )
    )
    file_window = Window.partitionBy("split.file")
    first_nonblank_id = F.min(F.when(_has_content(), F.col("id")))
    splits = (
        lines.groupBy("split")
        .agg(
            F.max("id").alias("last"),
            F.count("*").alias("size"),
            first_nonblank_id.alias("top"),
        )
        .withColumn(
            "shift",
            F.sum("size").over(file_window.orderBy("split.start")) - F.col("last"),
        )
        .select(
            "split",
            "size",
            "shift",
            F.min(F.col("top") + F.col("shift")).over(file_window).alias("header"),
        )
    )
    numbered = lookup_join(lines, splits, "split", counts="size")
    numbered = numbered.selectExpr(
        "split", "split.file", "id + shift AS number", "header", "text"
    )
    return numbered.withColumn("line", F.struct("file", "number"))


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``file`` and the ``first`` and ``last`` line numbers of each multiline record."""
    split_window = Window.partitionBy("split").orderBy("number")
    file_window = Window.partitionBy("split.file").orderBy("split.start")
    transitions = materialize(
        _compose_transitions(_quote_state_transitions(lines), split_window)
    )
    per_split = transitions.groupBy("split").agg(
        *[F.max_by(name, "number").alias(name) for name in ("flip", "fixed")]
    )
    initial_state = (
        F.lag(_quote_state_after(F.lit(_OUTSIDE)), default=_OUTSIDE)
        .over(file_window)
        .alias("entry")
    )
    boundaries = (
        lookup_join(
            transitions,
            _compose_transitions(per_split, file_window).select("split", initial_state),
            "split",
        )
        .withColumn("after", _quote_state_after(F.col("entry")))
        .withColumn("before", F.coalesce(F.lag("after").over(split_window), "entry"))
        .filter("before != after")
        .select("file", "number", "before")
    )
    # Opening and closing boundaries alternate within a file, so each closing one pairs with the previous row.
    return (
        with_row_number(boundaries, ["file", "number"], "border")
        .groupBy("file", F.col("border") - F.col("before"))
        .agg(F.min("number").alias("first"), F.max("number").alias("last"))
        .filter("first < last")
    )


def _quote_state_transitions(lines: DataFrame) -> DataFrame:
    """Return the few lines that can open or close a quoted field, each with its ``flip`` or ``fixed`` transition."""

    def is_complete(*parts: Column) -> Column:
        return is_well_formed(F.concat(*parts), extract_raw_fields(F.concat(*parts)))

    text, quote = _strip_carriage_return(), F.lit('"')
    opens, closes = F.col("opens"), F.col("closes")
    fixed_state = F.when(~closes, _INSIDE).when(~opens, _OUTSIDE)
    return (
        lines.filter(F.col("text").contains(quote))
        .withColumns(
            {
                "opens": ~is_complete(text) & is_complete(text, quote),
                "closes": is_complete(quote, text),
            }
        )
        .filter(opens | closes)
        .select(
            "split",
            "file",
            "number",
            (opens & closes).cast("int").alias("flip"),
            fixed_state.alias("fixed"),
        )
    )


def _compose_transitions(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Compose transitions cumulatively over ``order``, combining the last fixed state, if any, with later flips."""
    transitions = transitions.withColumn("flip", F.sum("flip").over(order) % 2)
    last_fixed = F.last(F.col("fixed") + F.col("flip"), ignorenulls=True).over(order)
    return transitions.withColumn("fixed", (last_fixed + F.col("flip")) % 2)


def _quote_state_after(initial_state: Column) -> Column:
    return F.coalesce("fixed", (initial_state + F.col("flip")) % 2)
