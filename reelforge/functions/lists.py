"""Column expressions for lists stored as delimited strings, such as genres and casts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def _normalise_list_text(text: Column | str) -> Column:
    """Replace null, and the ``nan`` placeholder written by DataFrame exports, with an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(?i)\Anan\z", "")


def tokens(text: Column | str, separator: str = SEPARATOR) -> Column:
    """Split a list into trimmed, non-empty tokens, preserving order and duplicates. Never returns null."""
    escaped_sep = re.escape(separator)
    token_pattern = rf"(?U)[^{escaped_sep}\s](?:[^{escaped_sep}]*[^{escaped_sep}\s])?"
    return F.regexp_extract_all(_normalise_list_text(text), F.lit(token_pattern), 0)


def token_set(*columns: Column | str) -> Column:
    """Return the distinct tokens of one or more lists, sorted by code point."""
    return F.sort_array(F.array_distinct(F.concat(*map(tokens, columns))))


def pieces(text: Column | str) -> Column:
    """Split a list without trimming or dropping items. Returns null for a null or empty string."""
    return F.split(F.nullif(text, F.lit("")), re.escape(SEPARATOR))


def piece_count(text: Column | str) -> Column:
    """Count the items in a list, including empty ones. Returns 0 for a missing list."""
    normalised = _normalise_list_text(text)
    return F.when(normalised == "", 0).otherwise(
        F.size(F.split(normalised, re.escape(SEPARATOR)))
    )


def join_items(items: Column | str) -> Column:
    """Join an array into a delimited string, skipping null items."""
    return F.array_join(items, SEPARATOR)


def join_items_by_rank(value_col: str, rank_col: str) -> Column:
    """Aggregate a group's values into a delimited string in rank order. Use on groups already limited to top k."""
    ranked = F.sort_array(
        F.collect_list(
            F.struct(F.col(rank_col).alias("rank"), F.col(value_col).alias("value"))
        )
    )
    return join_items(ranked["value"].cast("array<string>"))
