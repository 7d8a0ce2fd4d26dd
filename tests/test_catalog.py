"""Tests for enrichment, repair, genre rule and trend behaviour not covered by the SQL definitions."""

from __future__ import annotations

import pytest

from reelforge.errors import JobError, MissingInputError
from reelforge.plans.catalog import repair_enriched_catalog
from reelforge.plans.insights import (
    mine_genre_rules,
    saved_genre_rules,
    suggest_complementary_genres,
    yearly_trends,
)
from tests.support import assert_rows, write_tables


def test_rerunning_repair_only_refreshes_rating_stats(spark, tmp_path):
    movie = (1, ' "A", The (1999)', "Drama", 90.0, "Bo Vik", None)
    raw_dir = write_tables(
        tmp_path / "raw", enriched_movies=[movie, movie], ratings=[(1, 1, 4.0, 0)]
    )
    working_dir = str(tmp_path / "working")
    assert_rows(
        repair_enriched_catalog(spark, raw_dir, working_dir), [(*movie, 1999, 4.0, 1)]
    )
    updated_dir = write_tables(
        tmp_path / "later", ratings=[(1, 1, 4.0, 0), (2, 1, 1.0, 0)]
    )
    assert_rows(
        repair_enriched_catalog(spark, [working_dir, updated_dir], working_dir),
        [(*movie, 1999, 2.5, 2)],
    )


def test_rules_with_multiple_consequents_are_saved_and_loaded(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, movies=[(1, "", "A|B|C"), (2, "", "A"), (3, "", None)]
    )
    assert (
        mine_genre_rules(
            spark, data_dir, data_dir, min_support=0.3, min_confidence=0.5
        ).count()
        == 12
    )
    rule_df = saved_genre_rules(spark, data_dir, display_decimals=3).filter(
        "consequents = 'B|C'"
    )
    assert_rows(rule_df.drop("rule_rank"), [("A", "B|C", 0.333, 0.5, 1.5)])


def test_min_support_is_inclusive(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        movies=[
            (movie_id, "", "A|B" if movie_id < 7 else "") for movie_id in range(100)
        ],
    )
    assert mine_genre_rules(spark, data_dir, min_support=0.07).count() == 2


def test_no_rules_are_saved_without_frequent_itemsets(spark, odd_dir, tmp_path, caplog):
    assert mine_genre_rules(spark, odd_dir, str(tmp_path), min_support=0.99).isEmpty()
    assert "no rules are saved" in caplog.text
    assert not any(tmp_path.iterdir())
    with pytest.raises(JobError, match="support"):
        mine_genre_rules(spark, odd_dir, min_support=0)


def test_trends_require_enriched_movies_but_not_ratings(spark, tmp_path):
    data_dir = write_tables(tmp_path, movies=[(1, "A (1999)")])
    with pytest.raises(MissingInputError, match="enriched_movies"):
        yearly_trends(spark, data_dir)
    write_tables(tmp_path, enriched_movies=[(1, "A (1999)", "", 80.0, "a||b")])
    assert_rows(yearly_trends(spark, data_dir), [(1999, 1, 0, 80.0, 3.0, 80.0, 3.0)])


def test_saved_rules_require_mining_and_round_half_to_even(spark, tmp_path):
    with pytest.raises(MissingInputError, match="mine them first"):
        saved_genre_rules(spark, str(tmp_path))
    data_dir = write_tables(
        tmp_path, genre_rules=[(1, 'É, "A"', "B", 0.8125, 0.8125 + 1e-12, 1.0135)]
    )
    assert_rows(
        saved_genre_rules(spark, data_dir), [(1, 'É, "A"', "B", 0.812, 0.812, 1.014)]
    )


def test_saved_rules_suggest_missing_genres(spark, tmp_path):
    rules = [
        (1, "A|B", "C", 0.1, 0.9, 3.0),
        (2, "A", "B|C", 0.1, 0.5, 2.0),
        (3, "C", "D", 0.1, 0.4, 1.5),
    ]
    movies = [
        (1, "One", " B|A|A"),
        (2, "Two", "a|B"),
        (3, "Three", "A|B|C|D"),
        (4, "Four", "nan"),
        (5, "Five", None),
    ]
    data_dir = write_tables(tmp_path, genre_rules=rules, movies=movies)
    assert_rows(
        suggest_complementary_genres(spark, data_dir, data_dir),
        [(1, "C", 2, 1, "A|B", 0.9, 3.0)],
    )
