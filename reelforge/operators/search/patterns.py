"""Regular expression matching between many user-supplied patterns and many titles.

Most patterns have a literal that any match must contain. Those literals go through the substring
join as a prefilter, and the regex is evaluated only on the resulting candidates. The few patterns
without a required literal, like ``^.{3}$``, are evaluated on every title, tile by tile. Plain-text
patterns are matched with ``contains``, and all others with a vectorised, non-backtracking matcher.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.operators.core.joins import lookup_join
from reelforge.operators.core.tiles import search_in_tiles
from reelforge.operators.search.linear_patterns import LinearMatcher, compile_pattern
from reelforge.operators.search.substring import (
    find_substring_matches,
    distinct_titles,
    summarise_matches,
)
from reelforge.runtime import (
    materialize,
    materialize_and_measure,
    run_concurrently,
    register_pickle_by_value,
    repartition_across_cluster,
)

register_pickle_by_value(__name__)

# Most patterns are plain text, which Spark can match natively.
_PLAIN_TEXT = re.compile(r"""^[A-Za-z0-9 ,:;&'"!/%_-]+(?![\s\S])""")
# Applied in order, these rewrites reduce a pattern to its required literals and replace the rest with ".".
_LITERAL_EXTRACTION_RULES = [
    (
        r"(?s).*(\(\?|\\[0-9NUux]).*",
        ".",
    ),  # extensions and multi-character escapes: assume no required literal
    (r"(?s)\\.|\[\^?+\]?+(?:\\.|[^\]\\])*+\]", "."),  # escapes and character classes
    (
        r"\(([^()|]*+)\)(?![*?{])",
        ".$1.",
    ),  # a plain group is required, like the text around it
    (r"(?s)\(.*\)", "."),  # any other group may be optional or have alternatives
    (
        r"[^|]?(?:[*?]|\{[0-9,]*+\})",
        ".",
    ),  # a character with one of these quantifiers may be optional or repeated
    (r"[\^$+]", "."),
]


def _are_valid(patterns: pd.Series) -> pd.Series:
    return patterns.map(
        lambda pattern: bool(_PLAIN_TEXT.match(pattern) or compile_pattern(pattern))
    )


def _filter_regex_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose ``pattern`` matches their ``title``. Consecutive rows with the same pattern share a matcher call."""
    matcher = LinearMatcher()
    for batch in batches:
        runs = pc.run_end_encode(batch["pattern"])
        slices = [
            batch["title"][start:end]
            for start, end in pairwise([0, *runs.run_ends.to_pylist()])
        ]
        yield batch.filter(
            np.concatenate([*map(matcher.finds, runs.values.to_pylist(), slices)])
        )


def _scan_tile(patterns: pd.DataFrame, titles: pd.DataFrame, k: int) -> pd.DataFrame:
    """Aggregate the matches in a tile into one row per matching pattern."""
    matcher = LinearMatcher()
    texts = pa.array(titles["text"].tolist())
    rows = []
    for pattern in patterns["pattern"]:
        matched = titles[matcher.finds(pattern, texts)]
        if len(matched):
            ids = sorted(matched.nsmallest(k, "movie_id")["ids"].explode())[:k]
            rows.append((pattern, ids[0], matched["copies"].sum(), ids))
    return pd.DataFrame(rows, columns=["pattern", "movie_id", "copies", "ids"])


def _fold_case(text: Column | str) -> Column:
    """Case-fold text at least as aggressively as the matcher does, so that the join has no false negatives."""
    # Spark would simplify a direct upper(lower(text)) to upper(text), which differs for some letters.
    return F.upper(
        F.replace(F.lower(text), F.lit("\N{COMBINING DOT ABOVE}"), F.lit(""))
    )


def required_literals(pattern: Column) -> Column:
    """Extract the longest literal of each alternative. Every match contains one of them; any may be empty."""
    text = pattern
    for rule_regex, replacement in _LITERAL_EXTRACTION_RULES:
        text = F.regexp_replace(text, rule_regex, replacement)

    def get_longest_literal(alternative: Column) -> Column:
        runs = F.transform(
            F.split(alternative, r"\."),
            lambda run: F.struct(F.length(run), run.alias("run")),
        )
        return F.array_max(runs)["run"]

    # The rewrites may have removed a top-level "|" between two groups.
    may_hide_alternation = pattern.rlike(r"(?s)\).*\|.*\(")
    literals = F.array_distinct(
        F.transform(F.split(_fold_case(text), r"\|"), get_longest_literal)
    )
    return F.when(may_hide_alternation, F.array(F.lit(""))).otherwise(literals)


def find_pattern_matches(patterns: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Return ``is_valid`` for each distinct ``pattern``, plus ``match_count`` and ``k`` ``first_ids`` if it matches.

    Patterns use Python's syntax and match anywhere in the title, ignoring case.
    """
    parsed_patterns = repartition_across_cluster(patterns, "pattern").select(
        "pattern",
        F.pandas_udf(_are_valid, "boolean")("pattern").alias("is_valid"),
        required_literals(F.col("pattern")).alias("literals"),
    )
    is_unanchored = F.array_contains("literals", "")
    (parsed_patterns, (unanchored_count,)), titles = run_concurrently(
        movies.sparkSession,
        partial(
            materialize_and_measure,
            parsed_patterns,
            F.count_if(F.col("is_valid") & is_unanchored),
        ),
        partial(materialize, distinct_titles(movies, F.col("title"), k)),
    )
    valid_patterns = parsed_patterns.where("is_valid")
    matches = _find_anchored_matches(valid_patterns.where(~is_unanchored), titles)

    if unanchored_count:
        constant_group = F.lit(0).alias("group")
        full_scan_matches = search_in_tiles(
            valid_patterns.where(is_unanchored).select(constant_group, "pattern"),
            titles.select(constant_group, "*"),
            partial(_scan_tile, k=k),
            "pattern string, movie_id long, copies long, ids array<long>",
        )
        matches = matches.unionByName(full_scan_matches)
    summaries = summarise_matches(matches, "pattern", k)
    return parsed_patterns.drop("literals").join(
        summaries.hint("merge"), "pattern", "left"
    )


def _find_anchored_matches(patterns: DataFrame, titles: DataFrame) -> DataFrame:
    pattern_literals = patterns.select(
        "pattern", "literals", F.explode("literals").alias("query_key")
    )
    texts = titles.withColumns({"title": F.col("text"), "text": _fold_case("text")})
    literal_matches = find_substring_matches(
        pattern_literals.select("query_key").distinct(), texts
    )
    candidates = lookup_join(
        literal_matches, pattern_literals, "query_key", costly=True
    )
    # Deduplicate titles that contain several of a pattern's literals by keeping only the first matching literal.
    first_matching_literal = F.get(
        F.filter("literals", lambda literal: F.col("text").contains(literal)), 0
    )
    is_plain = F.col("pattern").rlike(_PLAIN_TEXT.pattern)
    # Three non-ASCII letters match an ASCII letter case-insensitively but do not lowercase to it.
    contains_pattern = F.lower(F.translate("title", "İıſ", "iis")).contains(
        F.lower("pattern")
    )
    columns = ["pattern", "movie_id", "copies", "ids"]
    candidates = candidates.where(
        (F.col("query_key") == first_matching_literal) & (~is_plain | contains_pattern)
    )
    candidates = materialize(
        candidates.select(*columns, F.when(~is_plain, F.col("title")).alias("title"))
    )
    regex_candidates = candidates.where(
        F.col("title").isNotNull()
    ).sortWithinPartitions("pattern")
    regex_matches = regex_candidates.mapInArrow(
        _filter_regex_matches, candidates.schema
    )
    return candidates.where(F.col("title").isNull()).union(regex_matches).drop("title")
