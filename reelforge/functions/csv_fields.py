"""Strict parsing of a single CSV line.

Spark's CSV parser tolerates unclosed quotes and text after a closing quote. Delivery validation must
reject such lines, so the grammar is defined explicitly as a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions.text import empty_as_null

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED_FIELD = r'(?!")[^,]*+'


def extract_raw_fields(line: Column) -> Column:
    """Extract the fields of a line with their quotes intact, stopping at the first malformed field."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_QUOTED_FIELD}|{_UNQUOTED_FIELD}),"), 1
    )


def is_well_formed(line: Column, fields: Column) -> Column:
    """Check whether the fields from ``extract_raw_fields`` cover the entire line."""
    return F.array_join(fields, ",") == line


def unwrapped(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_as_null(F.when(field.startswith('"'), unquoted).otherwise(field))
