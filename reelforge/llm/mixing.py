"""Mix sources according to target weights, with exact word counts.

Documents are ordered pseudo-randomly by hash within each source. A range sort and a distributed prefix
sum of word counts locate the cutoff document, where the source's budget is exhausted. The resulting plan
has one row per source, so applying it takes a lookup join and a comparison. Text is excluded from the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm.corpus import (
    WORD_PATTERN,
    or_empty,
    pack_documents,
    unpack_documents,
)
from reelforge.operators.core.joins import lookup_join
from reelforge.operators.core.ranking import with_row_number, with_running_totals
from reelforge.runtime import materialize


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    indexed_sources = with_row_number(
        docs.select("source").distinct(),
        [F.asc_nulls_last("source")],
        "number",
        start=0,
    )
    weights = F.array(*[F.lit(float(weight)) for weight in weight_cycle])
    return indexed_sources.select(
        "source", weights[F.col("number") % len(weight_cycle)].alias("weight")
    )


def allocate_word_budget(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Allocate a word budget across documents according to their source weights.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row,
    where ``source_size`` and ``target`` are per-source values.

    ``total_words`` (default: the corpus size) is split across sources in proportion to ``weight``. Each target
    is capped at ``max_epochs`` passes over its source, and the excess is redistributed to the other sources.
    ``taken`` is the number of words sampled from the row across all epochs, and sums to the rounded target.

    A null source is treated as its own source. Sources without a positive weight get no budget, and duplicate
    weight entries are summed. A null text has size 0. Rows with the same id, source and text are all counted and
    get the same allocation: if the cutoff falls on them, they split the remaining budget equally, rounded down.
    """
    sized_docs = _pack_with_word_counts(
        docs.select("doc_id", "text", "source"), seed
    ).withColumn("doc", F.col("doc").dropFields("text"))
    allocations = _with_allocations(
        materialize(sized_docs), weights, total_words, max_epochs
    )
    return allocations.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "doc.source"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to ``allocate_word_budget``.

    Each row is emitted once per ``epoch`` (1-based) in which it is sampled, along with ``n_words``. The copy at
    a source's cutoff is truncated after its last allocated word. Rows without words are dropped.
    """
    allocations = _with_allocations(
        _pack_with_word_counts(docs, seed), weights, total_words, max_epochs
    )
    epochs = F.when(
        F.col("taken") > 0,
        F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")),
    )
    epoch_rows = allocations.select(
        "doc", "size", "taken", F.explode(epochs).alias("epoch")
    )
    n_words = F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    truncated_text = F.array_join(
        F.slice(F.split("doc.text", r"(?<=\S)(?=\s)"), 1, n_words.cast("int")), ""
    )
    text = F.when(n_words < F.col("size"), truncated_text).otherwise(F.col("doc.text"))
    return unpack_documents(epoch_rows, text, epoch=F.col("epoch"), n_words=n_words)


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return or_empty(F.concat(F.lit("="), "source"))


def _pack_with_word_counts(docs: DataFrame, seed: int) -> DataFrame:
    return pack_documents(
        docs,
        source=_source_key(),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
        size=F.regexp_count(or_empty("text"), F.lit(WORD_PATTERN)).cast("long"),
    )


def _with_allocations(
    sized_docs: DataFrame, weights: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    draw_totals = sized_docs.groupBy("source", "draw").agg(
        F.sum("size").alias("words"), F.count("*").alias("repeats")
    )
    running_totals = with_running_totals(
        draw_totals, ["source", "draw"], {"through": "words"}
    )
    running_totals = materialize(
        running_totals.withColumn("before", F.col("through") - F.col("words"))
    )
    source_stats = running_totals.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sum("repeats").alias("n_rows"),
        F.min("before").alias("start"),
    )
    budgets = materialize(
        _with_targets(source_stats, weights, total_words, max_epochs).selectExpr(
            "*",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "start + bigint(round(target)) % greatest(source_size, 1) AS stop",
        )
    )
    cutoffs = (
        lookup_join(running_totals, budgets, "source")
        .filter("before <= stop AND stop < through")
        .selectExpr(
            "source", "draw AS cut_draw", "(stop - before) div repeats AS cut_words"
        )
    )
    partial_epoch_sql = "CASE WHEN draw < cut_draw THEN size WHEN draw = cut_draw THEN least(size, cut_words) ELSE 0 END"
    docs_with_budgets = lookup_join(
        sized_docs,
        budgets.join(cutoffs, "source", "left"),
        "source",
        "left",
        counts="n_rows",
    )
    return docs_with_budgets.withColumn(
        "taken", F.expr(f"epochs * size + {partial_epoch_sql}")
    )


def _with_targets(
    source_stats: DataFrame,
    weights: DataFrame,
    total_words: int | None,
    max_epochs: int,
) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key().alias("source"))
        .agg(F.sum("weight").alias("weight"))
    )
    source_stats = materialize(source_stats.join(weights, "source", "left"))
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    total_budget = F.sum("source_size") if total_words is None else F.lit(total_words)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = total_budget - F.sum(F.when(is_capped, cap).otherwise(0))
        (next_words_per_weight,) = source_stats.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return source_stats.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight
