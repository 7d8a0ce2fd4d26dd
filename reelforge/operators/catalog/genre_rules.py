"""Frequent itemset and association rule mining for movie genres."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.functions.lists import join_items, token_set
from reelforge.operators.core.joins import lookup_join
from reelforge.operators.core.ranking import score_desc_order, top_overall
from reelforge.runtime import materialize


def find_frequent_itemsets(movies: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Return ``genres``, ``movie_count`` and ``support`` for each genre itemset that meets ``min_support``."""
    if not 0 < min_support <= 1:
        raise JobError(
            f"The minimum support must be above 0 and at most 1, not {min_support}."
        )
    baskets = movies.select(token_set("genres").alias("items"))
    total = max(baskets.count(), 1)
    # MLlib computes ceil(minSupport * total) in floating point. Subtract 0.5 so it rounds up to exactly min_count.
    min_count = math.ceil(total * Fraction(str(min_support)))
    itemsets = FPGrowth(minSupport=(min_count - 0.5) / total).fit(baskets).freqItemsets
    return materialize(
        itemsets.select(
            F.sort_array("items").alias("genres"),
            F.col("freq").alias("movie_count"),
            (F.col("freq") / total).alias("support"),
        )
    )


def derive_association_rules(
    itemsets: DataFrame, min_confidence: float = 0.2
) -> DataFrame:
    """Derive all association rules that meet ``min_confidence`` from the frequent itemsets.

    MLlib only generates single-consequent rules, so antecedent/consequent splits are enumerated by bitmask.
    """
    max_mask = F.pow(2, F.size("genres")).cast("long") - 2
    subset = F.filter("genres", lambda _, index: F.getbit("mask", index) == 1)
    candidate_rules = (
        itemsets.filter(F.size("genres") > 1)
        .withColumn("mask", F.explode(F.sequence(F.lit(1), max_mask)))
        .withColumns(
            {
                "antecedents": join_items(subset),
                "consequents": join_items(F.array_except("genres", subset)),
            }
        )
    )
    antecedents = itemsets.select(
        join_items("genres").alias("antecedents"),
        F.col("movie_count").alias("antecedent_count"),
    )
    consequents = itemsets.select(
        join_items("genres").alias("consequents"),
        F.col("support").alias("consequent_support"),
    )
    # Dividing integer counts gives the double nearest the true ratio, so rules exactly at the threshold are kept.
    confidence = F.col("movie_count") / F.col("antecedent_count")
    return (
        candidate_rules.join(antecedents, "antecedents")
        .filter(confidence >= min_confidence)
        .join(consequents, "consequents")
        .select(
            "antecedents",
            "consequents",
            "support",
            confidence.alias("confidence"),
            (confidence / F.col("consequent_support")).alias("lift"),
        )
    )


def get_top_rules_by_lift(rules: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` rules by lift, ranked in ``rule_rank``."""
    return top_overall(
        rules, score_desc_order("lift", "antecedents", "consequents"), k, "rule_rank"
    )


def infer_missing_genres(movies: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each missing ``genre`` implied by a movie's existing genres, with its ``rule_count`` and top-ranked rule.

    Rules are joined on their first antecedent, so each is only checked against movies with that genre.
    """
    baskets = movies.select("movie_id", token_set("genres").alias("own")).withColumn(
        "anchor", F.explode("own")
    )
    parsed_rules = rules.withColumns(
        {"needed": token_set("antecedents"), "implied": token_set("consequents")}
    )
    candidates = lookup_join(
        baskets, parsed_rules.withColumn("anchor", F.get("needed", 0)), "anchor"
    )
    top_rule = F.min(F.struct("rule_rank", "antecedents", "confidence", "lift")).alias(
        "strongest"
    )
    return (
        candidates.filter(F.size(F.array_except("needed", "own")) == 0)
        .withColumn("genre", F.explode(F.array_except("implied", "own")))
        .groupBy("movie_id", "genre")
        .agg(F.count("*").cast("int").alias("rule_count"), top_rule)
        .select("movie_id", "genre", "rule_count", "strongest.*")
    )
