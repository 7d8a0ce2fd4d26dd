"""Parse and validate incoming CSV lines. Each data line produces a row, and invalid lines never fail the batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.csv_fields import is_well_formed, extract_raw_fields, unwrapped
from reelforge.functions.lists import tokens
from reelforge.functions.numbers import decimal_number, or_default, whole_number
from reelforge.operators.catalog.cleaning import DEFAULT_RUNTIME

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line_text"]
CATALOG_FIELDS = ["movie_id", "title", "genres"]
RATING_FIELDS = ["user_id", "movie_id", "rating", "rated_at"]
UPLOAD_FIELDS = ["title", "release_year", "runtime", "genres", "cast_names"]

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse catalog entries. A line is accepted if it has three fields and an integer ID."""
    movie_id = whole_number(F.col("movie_id"))
    return _parse(lines, CATALOG_FIELDS, movie_id.isNotNull(), {"movie_id": movie_id})


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ratings. A line is accepted if its IDs and timestamp are integers and its rating is empty or in range."""
    typed_cols = {
        name: whole_number(F.col(name)) for name in ("user_id", "movie_id", "rated_at")
    }
    rating = decimal_number(F.col("rating"))
    is_valid = F.col("rating").isNull() | rating.between(LOWEST_RATING, HIGHEST_RATING)
    for column in typed_cols.values():
        is_valid &= column.isNotNull()
    return _parse(lines, RATING_FIELDS, is_valid, typed_cols | {"rating": rating})


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """Parse movies uploaded for scoring. A four-digit year is required; non-numeric runtimes use the default."""
    typed_cols = {
        "release_year": F.col("release_year").try_cast("int"),
        "runtime": or_default(decimal_number(F.col("runtime")), DEFAULT_RUNTIME),
        "genres": tokens("genres"),
        "cast_names": tokens("cast_names"),
    }
    return _parse(
        lines, UPLOAD_FIELDS, F.col("release_year").rlike(r"\A[0-9]{4}\z"), typed_cols
    )


def _parse(
    lines: DataFrame, fields: list[str], is_valid: Column, typed_cols: dict[str, Column]
) -> DataFrame:
    """Split data lines into ``fields``, which are set to null for rejected lines.

    ``is_valid`` and ``typed_cols`` are evaluated against the fields' string values.
    """
    line = F.col("line_text")
    raw_fields = F.col("raw")
    is_complete = is_well_formed(line, raw_fields) & (F.size(raw_fields) == len(fields))
    parsed = (
        lines.filter((F.col("line_no") != 1) & (line != ""))
        .withColumn("raw", extract_raw_fields(line))
        .withColumns(
            {
                name: unwrapped(F.get(raw_fields, position))
                for position, name in enumerate(fields)
            }
        )
        .withColumn("accepted", F.coalesce(is_complete & is_valid, F.lit(False)))
    )
    output_cols = [
        F.when(F.col("accepted"), typed_cols.get(name, F.col(name))).alias(name)
        for name in fields
    ]
    return parsed.select(*LINE_COLUMNS, "accepted", *output_cols)
