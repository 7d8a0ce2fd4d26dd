"""Jobs that mine genre association rules and compute yearly catalog trends."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.errors import MissingInputError
from reelforge.functions.lists import join_items
from reelforge.functions.numbers import round_for_display
from reelforge.operators.catalog import genre_rules, trends
from reelforge.runtime import stored_size, work_folder
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders
from reelforge.sources.releases import resolve_release_path

log = logging.getLogger(__name__)


def frequent_genre_sets(
    spark: SparkSession, data_dir: Folders, min_support: float = 0.05
) -> DataFrame:
    """Find the catalog's frequent genre itemsets with a support of at least ``min_support``."""
    itemsets = genre_rules.find_frequent_itemsets(
        Dataset(spark, data_dir).movies, min_support
    )
    return itemsets.select(
        join_items("genres").alias("genre_set"),
        F.size("genres").alias("set_size"),
        "movie_count",
        "support",
    )


def mine_genre_rules(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    min_support: float = 0.05,
    min_confidence: float = 0.2,
    display_decimals: int | None = None,
) -> DataFrame:
    """Mine genre association rules, and save the top 50 by lift as ``genre_rules.parquet``.

    Antecedents and consequents may each contain several genres. Returns the output of ``saved_genre_rules``.
    """
    itemsets = genre_rules.find_frequent_itemsets(
        Dataset(spark, data_dir).movies, min_support
    )
    rules = genre_rules.get_top_rules_by_lift(
        genre_rules.derive_association_rules(itemsets, min_confidence)
    )
    if not stored_size(itemsets).rows:
        log.warning(
            "No genre reaches a support of %s, so no rules are saved.", min_support
        )
        return rules
    folder = output_dir or work_folder(spark, "rules")
    files.write_parquet(rules, files.join_path(folder, "genre_rules.parquet"))
    return saved_genre_rules(spark, folder, display_decimals)


def saved_genre_rules(
    spark: SparkSession, rules_dir: str, display_decimals: int | None = 3
) -> DataFrame:
    """Load the rules saved by ``mine_genre_rules`` or a refresh, rounded for display. Does not read the catalog."""
    data = Dataset(spark, resolve_release_path(spark, rules_dir))
    if not data.is_readable("genre_rules"):
        raise MissingInputError(
            f"No readable genre rules are saved in {rules_dir}; mine them first."
        )
    return round_for_display(
        data.table("genre_rules"), ["support", "confidence", "lift"], display_decimals
    )


def suggest_complementary_genres(
    spark: SparkSession, data_dir: Folders, rules_dir: str
) -> DataFrame:
    """Suggest additional genres for each catalog movie using the saved association rules.

    A rule applies to a movie that has all its antecedents, and suggests the consequents that the movie lacks.
    Rules are not applied transitively. Editors can use the suggestions to fill in missing genres.
    """
    rules = saved_genre_rules(spark, rules_dir, display_decimals=None)
    return genre_rules.infer_missing_genres(Dataset(spark, data_dir).movies, rules)


def yearly_trends(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Aggregate popularity, runtime and cast size by release year, with moving averages over a five-row window.

    Requires the enriched catalog. If the ratings table is missing, each year's rating count is 0.
    """
    data = Dataset(spark, data_dir)
    movies_with_year = trends.filter_by_release_year(data.movies, data.enriched)
    return trends.with_moving_averages(
        trends.aggregate_by_year(movies_with_year, data.optional("ratings"))
    )
