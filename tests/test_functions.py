"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelforge.functions import csv_fields, lists, numbers, text


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input string to its expected value."""

    def assert_expression(expression, expected: dict) -> None:
        df = spark.createDataFrame([(value,) for value in expected], "value string")
        assert (
            dict(df.select("value", expression(F.col("value"))).collect()) == expected
        )

    return assert_expression


def test_title_year_extracts_first_four_ascii_digits_in_parentheses(check):
    titles = {
        "A (B) (1999) cut (2004)": 1999,
        "A (2007-2011)": None,
        "A 2071": None,
        "A (１９９９)": None,
        None: None,
    }
    check(text.title_year, titles)


def test_clean_title_strips_year_and_trailing_text(check):
    check(
        text.clean_title,
        {
            "\t A (B) (1999) x\ny": "A (B)",
            " No  year\xa0": "No  year",
            "(1999)": "",
            None: None,
        },
    )


def test_search_key_preserves_accents(check):
    check(text.search_key, {" CAFÉ\t": "café", "ЛИСТ": "лист", "  ": ""})


def test_date_year_requires_four_leading_digits(check):
    check(
        text.date_year,
        {
            "1999-01-01": 1999,
            "1999": 1999,
            "199": None,
            " 1999": None,
            "": None,
            None: None,
        },
    )


def test_tokens_are_trimmed_and_preserve_order_and_duplicates(check):
    check(
        lists.tokens,
        {
            "B| A a\t||B": ["B", "A a", "B"],
            "NaN": [],
            " nan": ["nan"],
            "": [],
            None: [],
        },
    )


def test_tokens_supports_comma_delimiter(check):
    check(lambda value: lists.tokens(value, ","), {"A, B|C,": ["A", "B|C"]})


def test_piece_count_includes_empty_tokens(check):
    check(lists.piece_count, {"A| B||": 4, " ": 1, "nan": 0, "": 0, None: 0})


def test_whole_number_accepts_only_digits_within_int64_range(check):
    max_int64 = 2**63 - 1
    check(
        numbers.whole_number,
        {
            "007": 7,
            str(max_int64): max_int64,
            str(max_int64 + 1): None,
            "-1": None,
            "1\n": None,
        },
    )


def test_decimal_number_requires_digits_on_both_sides_of_decimal_point(check):
    check(
        numbers.decimal_number,
        {"03.50": 3.5, "4": 4.0, ".5": None, "4.": None, "4e0": None, "NaN": None},
    )


def test_ranking_ignores_floating_point_noise(check):
    scores = {"0.30000000000000004": 0.3, "0.3000000011": 0.300000001, None: None}
    check(lambda value: numbers.round_for_ranking(value.cast("double")), scores)


def test_csv_fields_are_unquoted_but_not_trimmed(check):
    lines = {'1,"a,""b""", c': ["1", 'a,"b"', " c"], 'a"b,,""': ['a"b', None, None]}
    check(
        lambda line: F.transform(
            csv_fields.extract_raw_fields(line), csv_fields.unwrapped
        ),
        lines,
    )


def test_quoted_fields_must_end_with_closing_quote(check):
    lines = {
        '"a",b': True,
        '"a"x,b': False,
        'a,"b': False,
        '"' + 'x""' * 50_000 + '"': True,
    }
    check(
        lambda line: csv_fields.is_well_formed(
            line, csv_fields.extract_raw_fields(line)
        ),
        lines,
    )
