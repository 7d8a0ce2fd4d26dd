"""Column expressions for trimming, case folding and parsing catalog titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Release year in a catalog title: four digits in parentheses.
YEAR_PATTERN = r"\(([0-9]{4})\)"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` does not remove tabs."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def search_key(text: Column | str) -> Column:
    """Normalise text for search by trimming and lowercasing it. Accents are preserved."""
    return F.lower(trim_whitespace(text))


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def title_year(title: Column | str) -> Column:
    """Extract the first parenthesised year from a title, or null if there is none."""
    return empty_as_null(F.regexp_extract(title, YEAR_PATTERN, 1)).cast("int")


def clean_title(title: Column | str) -> Column:
    """Return the trimmed part of a title before its year, or the whole trimmed title if it has no year."""
    return trim_whitespace(F.regexp_replace(title, f"(?s){YEAR_PATTERN}.*", ""))


def date_year(date: Column | str, default: int | None = None) -> Column:
    """Extract the year from a ``YYYY-MM-DD`` string, or ``default`` if it does not start with four digits."""
    digits = empty_as_null(F.regexp_extract(date, r"^[0-9]{4}", 0))
    return F.coalesce(digits.cast("int"), F.lit(default))
