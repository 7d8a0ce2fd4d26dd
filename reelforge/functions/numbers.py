"""Strict number parsing, safe ratios and display rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores are compared at this precision so that floating-point noise never affects ranking.
RANK_DECIMALS = 9


def whole_number(text: Column) -> Column:
    """Parse a string of ASCII digits as a long. Returns null for any other input or on 64-bit overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def decimal_number(text: Column) -> Column:
    """Parse digits with an optional fraction as a double. Returns null for signs, exponents, ``NaN``, etc."""
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def or_default(value: Column | str, default: float | None) -> Column:
    """Cast the value to double, replacing null with ``default``."""
    return F.coalesce(value, F.lit(default)).cast("double")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if ``denominator`` is 0."""
    return or_default(F.try_divide(numerator, denominator), 0.0)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(F.try_multiply(part, F.lit(100.0)), total)


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to ``RANK_DECIMALS``. Avoids Spark's ``round``, whose string conversion is slow on many pairs."""
    scale = 10.0**RANK_DECIMALS
    return F.rint(F.try_multiply(score, F.lit(scale))) / scale


def round_for_display(
    df: DataFrame, columns: list[str], decimals: int | None
) -> DataFrame:
    """Round ``columns`` to ``decimals`` places using half-even rounding. ``None`` disables rounding."""
    if decimals is None:
        return df
    return df.withColumns(
        {name: F.bround(F.bround(name, RANK_DECIMALS), decimals) for name in columns}
    )
