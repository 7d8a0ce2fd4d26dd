"""Reads delivered CSV files as numbered lines, so bad records can be traced to their file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.runtime import materialize


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per line of each ``*.csv`` file in ``input_dir``: line_id, file_name, line_no and line_text.

    Large files are still read in parallel splits. A line's number is its position within its split plus
    the line counts of the file's preceding splits, so only one row per split needs sorting.
    """
    lines = materialize(
        spark.read.text(input_dir, pathGlobFilter="*.csv").select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    split_offsets = (
        lines.groupBy("file_name", "split_start")
        .agg(F.max("line_id").alias("last_id"), F.count("*").alias("size"))
        .select(
            "file_name",
            "split_start",
            (F.sum("size").over(file_window) - F.col("last_id")).alias("shift"),
        )
    )
    # File names are percent-encoded. Escape literal plus signs so they are not decoded as spaces.
    file_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    return lines.join(split_offsets, ["file_name", "split_start"]).select(
        "line_id",
        file_name.alias("file_name"),
        (F.col("line_id") + F.col("shift")).alias("line_no"),
        "line_text",
    )
