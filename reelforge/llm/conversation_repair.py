"""Repair conversations at minimum edit cost into an optional system message and complete user-assistant exchanges.

Messages are encoded as signatures of roles and faults, which ``repair_dawg`` solves for all conversations at once.
A conversation normally fits in one *segment*. A longer one is range-sorted across the cluster and split into a
*chain* of segments. Each segment is solved for every pair of grammar states, and only a few numbers per segment
are then streamed through a single task to choose the states at the segment boundaries.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelforge.functions.expressions import let
from reelforge.llm.batches import map_partition_rows
from reelforge.llm.corpus import or_empty
from reelforge.llm.repair_dawg import (
    DELETE,
    FORCED_DELETE,
    END,
    START,
    STATES,
    find_min_cost_repairs,
    question,
)
from reelforge.operators.core.joins import lookup_join, sparse_left_join
from reelforge.operators.core.ranking import with_running_totals
from reelforge.runtime import materialize, stored_size

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
REPORT_METRICS = ("gaps", *FAULTS, "illegal", "cost")
# Maximum messages per segment. A long text counts as one extra message per _BYTES_PER_ROW bytes.
SEGMENT_ROWS, _BYTES_PER_ROW = 1024, 8192

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = [".", "!", "?"]
# Allowed pairs of consecutive roles, by initial.
_VALID_TRANSITIONS = ["su", "ua", "au"]
_DIGESTS_SCHEMA = "chain long, audit string, repaired_sha256 string"


def repair_conversations(
    turns: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Compute repairs from (conv_id, turn, role, text) rows, for ``get_repaired_turns`` and ``build_repair_report``.

    Messages are ordered by turn (nulls first), then role, then text. Each message gets the first fault that
    applies: *blank* (only ASCII whitespace), *duplicate* (same role and text as an earlier message) or
    *truncated* (does not end in one of ``.!?``). Blank and duplicate messages are always deleted, at a cost of 3.
    Other messages can be deleted (3), kept (0) or assigned another role (2), and retaining a truncated message
    adds 1. Inserting an empty message costs 2. Roles are compared by their first letter.

    A null role or text is treated as empty, a null ``conv_id`` as a regular id, and a repeated row as a
    duplicate. Other columns are ignored, and empty input gives an empty result. Results do not depend on
    ``segment_rows``.
    """
    messages = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        *[or_empty(name).alias(name) for name in ("role", "text")],
    ).withColumn("weight", F.expr(f"1 + octet_length(text) div {_BYTES_PER_ROW}"))
    sizes = messages.groupBy("conversation").agg(F.sum("weight").alias("size"))
    oversized = materialize(sizes.filter(F.col("size") > segment_rows))
    if not stored_size(oversized).rows:
        single_segments = _build_single_segments(messages)
        return _apply_edits(single_segments, find_min_cost_repairs(single_segments))

    messages = sparse_left_join(messages, oversized, "conversation")
    single_segments = _build_single_segments(messages.filter("size IS NULL"))
    chained_segments = _build_chained_segments(
        messages.filter("size IS NOT NULL"), segment_rows
    )
    options = _build_segment_options(chained_segments)
    repairs = materialize(
        find_min_cost_repairs(
            single_segments.select("question").union(options.select("question"))
        )
    )
    selected = chained_segments.join(
        _select_min_cost_chains(lookup_join(options, repairs, "question")), "segment"
    )
    selected = selected.select(
        "*", question("signature", F.col("entry"), F.col("goal"))
    )
    return _apply_edits(
        single_segments.unionByName(selected.select(*single_segments.columns)), repairs
    )


def get_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired messages: conv_id, a new 0-based ``turn``, role, text, ``edit`` and nullable ``old_turn``."""
    return repairs.select("conv_id", "offset", F.posexplode("repaired")).select(
        "conv_id", (F.col("offset") + F.col("pos")).alias("turn"), "col.*"
    )


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Return the ``REPORT_METRICS``, ``audit`` (one initial per edit) and ``repaired_sha256`` for each ``conv_id``.

    ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions between adjacent
    messages. The digest covers the ``role:text`` lines. It cannot be computed in parallel, so a chain's segments
    are hashed sequentially.
    """
    lines = F.transform(
        "repaired",
        lambda message: F.concat(message["role"], F.lit(":"), message["text"]),
    )
    transcripts = repairs.withColumn(
        "transcript", F.array_join(lines, "\n").cast("binary")
    )
    single_segments = transcripts.filter("chain IS NULL").withColumn(
        "repaired_sha256", F.sha2("transcript", 256)
    )
    chained_segments = transcripts.filter("chain IS NOT NULL")
    partitioned = chained_segments.select(
        "chain", "segment", "audit", "transcript"
    ).repartition("chain")
    digests = map_partition_rows(
        partitioned.sortWithinPartitions("chain", "segment"),
        _compute_chain_digests,
        _DIGESTS_SCHEMA,
    )
    totals = chained_segments.groupBy("chain", "conv_id").agg(
        *[F.sum(name).alias(name) for name in REPORT_METRICS]
    )
    columns = ["conv_id", *REPORT_METRICS, "audit", "repaired_sha256"]
    return single_segments.select(*columns).union(
        totals.join(digests.hint("merge"), "chain").select(*columns)
    )


def _build_single_segments(messages: DataFrame) -> DataFrame:
    """Build one segment per conversation. Each conversation must fit in a single segment."""

    def add_fault(message: Column, index: Column) -> Column:
        is_duplicate = F.array_position("said", F.col("said")[index]) <= index
        return message.withField("fault", _detect_fault(message["text"], is_duplicate))

    sorted_messages = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    segments = materialize(
        messages.repartition("conversation")
        .groupBy("conversation")
        .agg(sorted_messages.alias("messages"))
        .withColumn("said", F.arrays_zip("messages.role", "messages.text"))
        .select("conversation", F.transform("messages", add_fault).alias("messages"))
        .withColumn("signature", _segment_signature())
    )
    return segments.select(
        "conversation",
        "messages",
        question("signature", F.lit(START), F.lit(END)),
        F.lit(None).cast("struct<turn: long, role: string>").alias("previous"),
        *[
            F.lit(value).cast("long").alias(name)
            for name, value in [("chain", None), ("segment", 0), ("offset", 0)]
        ],
    )


def _build_chained_segments(messages: DataFrame, segment_rows: int) -> DataFrame:
    """Split long conversations into segments. A segment or chain id is the position of its first message."""
    # Give duplicate rows a unique tiebreaker so that the sort can spread them across tasks.
    messages = materialize(
        messages.withColumns({"one": F.lit(1), "copy": F.monotonically_increasing_id()})
    )
    sort_keys = ["conversation", "turn", "role", "text", "copy"]
    dedup_key = F.struct("conversation", "role", F.sha2("text", 256).alias("digest"))
    messages = materialize(
        with_running_totals(
            messages, sort_keys, {"position": "one", "load": "weight"}
        ).withColumn("said", dedup_key)
    )
    duplicates = (
        messages.groupBy("said")
        .agg(F.min("position").alias("first"), F.count("*").alias("times"))
        .filter("times > 1")
    )
    fault = _detect_fault(F.col("text"), F.col("position") > F.col("first")).alias(
        "fault"
    )
    message = F.struct(
        "position", F.struct("turn", "role", "text", fault).alias("message")
    )
    segments = materialize(
        sparse_left_join(messages, duplicates, "said")
        .groupBy("conversation", F.expr(f"load div {segment_rows}"))
        .agg(
            F.min("position").alias("segment"),
            F.sort_array(F.collect_list(message))["message"].alias("messages"),
        )
        .select(
            "conversation",
            "segment",
            "messages",
            _segment_signature().alias("signature"),
        )
    )
    chains = segments.groupBy("conversation").agg(
        F.min("segment").alias("chain"),
        F.max("segment").alias("last_segment"),
        F.count("*").alias("n_segments"),
    )
    last_message = F.element_at("messages", -1)
    previous_messages = segments.select(
        "conversation",
        (F.col("segment") + F.size("messages")).alias("segment"),
        F.struct(
            last_message["turn"].alias("turn"), last_message["role"].alias("role")
        ).alias("previous"),
    )
    chained_segments = lookup_join(
        segments, chains, "conversation", counts="n_segments"
    )
    return materialize(
        chained_segments.join(previous_messages, ["conversation", "segment"], "left")
    )


def _detect_fault(text: Column, is_duplicate: Column) -> Column:
    def classify(last_char: Column) -> Column:
        return (
            F.when(last_char == "", BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(~last_char.isin(_SENTENCE_ENDS), TRUNCATED)
        )

    return let(F.right(F.rtrim(text, F.lit(_WHITE_SPACE)), F.lit(1)), classify)


def _role_initial(message: Column) -> Column:
    return F.left(message["role"], F.lit(1))


def _segment_signature() -> Column:
    def encode_message(message: Column) -> Column:
        role = F.when(
            _role_initial(message).isin(*"sua"), _role_initial(message)
        ).otherwise("x")
        fault_symbol = F.when(
            message["fault"] == TRUNCATED, F.translate(role, "suax", "SUAX")
        ).otherwise(FORCED_DELETE)
        return F.when(message["fault"].isNull(), role).otherwise(fault_symbol)

    return F.array_join(F.transform("messages", encode_message), "")


def _build_segment_options(segments: DataFrame) -> DataFrame:
    """Build each segment's ``question`` key for every candidate pair of ``entry`` and ``goal`` states."""
    entry_states = F.when(F.col("segment") == F.col("chain"), F.lit([START])).otherwise(
        F.lit(list(STATES))
    )
    goal_states = F.when(
        F.col("segment") == F.col("last_segment"), F.lit([END])
    ).otherwise(F.lit(list(STATES)))
    options = segments.withColumn("entry", F.explode(entry_states)).withColumn(
        "goal", F.explode(goal_states)
    )
    return options.select(
        "chain",
        "segment",
        "entry",
        "goal",
        question("signature", F.col("entry"), F.col("goal")),
    )


def _select_min_cost_chains(options: DataFrame) -> DataFrame:
    """Return each segment's ``entry``, ``goal`` and output message ``offset`` in its chain's minimum-cost repair."""
    # No audit of a segment is a prefix of another, so their lexicographic order breaks ties between equal-cost chains.
    preference = (
        F.row_number()
        .over(Window.partitionBy("segment", "entry").orderBy("edits.edit"))
        .alias("preference")
    )
    n_kept = F.size(F.array_remove("edits.edit", DELETE)).alias("n_kept")
    options = options.dropna(subset="cost").select(
        "chain", "segment", "entry", "goal", "cost", preference, n_kept
    )
    reverse_sorted = options.repartition("chain").sortWithinPartitions(
        F.desc("segment")
    )
    best_goals = map_partition_rows(
        reverse_sorted,
        _select_best_goals,
        "chain long, segment long, entry int, goal int, n_kept int",
    )
    return map_partition_rows(
        best_goals.sortWithinPartitions("segment"),
        _trace_best_path,
        "segment long, entry int, goal int, offset long",
    )


def _select_best_goals(options: Iterator[tuple]) -> Iterator[tuple]:
    """Scan each chain backwards, yielding the goal with the lowest remaining cost per segment and entry state."""
    remaining_cost = {}
    for (chain, segment), segment_options in groupby(options, itemgetter(0, 1)):
        best = {}
        for _, _, entry, goal, cost, preference, n_kept in segment_options:
            candidate = (
                cost + (0 if goal == END else remaining_cost.get(goal, math.inf)),
                preference,
                goal,
                n_kept,
            )
            best[entry] = min(best.get(entry, candidate), candidate)
        remaining_cost = {entry: cost for entry, (cost, *_) in best.items()}
        yield from (
            (chain, segment, entry, goal, n_kept)
            for entry, (_, _, goal, n_kept) in best.items()
        )


def _trace_best_path(choices: Iterator[tuple]) -> Iterator[tuple]:
    """Scan each chain forwards, yielding each segment's states and offset along the optimal path."""
    for _, chain_choices in groupby(choices, itemgetter(0)):
        state, offset = START, 0
        for segment, segment_choices in groupby(chain_choices, itemgetter(1)):
            goal, n_kept = {entry: rest for _, _, entry, *rest in segment_choices}[
                state
            ]
            yield segment, state, goal, offset
            state, offset = goal, offset + n_kept


def _apply_edits(segments: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the edits to each segment and return its metrics, audit and ``repaired`` messages."""

    def sum_over_adjacent(metric_func) -> Column:
        def compare_to_previous(message: Column, index: Column) -> Column:
            return metric_func(
                F.coalesce(
                    F.get("messages", index - 1).dropFields("text", "fault"), "previous"
                ),
                message,
            )

        values = F.array_compact(F.transform("messages", compare_to_previous))
        return F.aggregate(
            values,
            F.lit(0).cast("long"),
            lambda total, value: total + value.cast("long"),
        )

    def count_skipped_turns(previous: Column, current: Column) -> Column:
        return F.greatest(current["turn"] - previous["turn"] - 1, F.lit(0))

    def is_invalid_transition(previous: Column, current: Column) -> Column:
        return ~F.concat(_role_initial(previous), _role_initial(current)).isin(
            _VALID_TRANSITIONS
        )

    def count_faults(fault: str) -> Column:
        return (
            F.size(F.filter("messages.fault", lambda x: x == fault))
            .cast("long")
            .alias(fault)
        )

    def apply_edit(edit: Column) -> Column:
        original = F.get("messages", edit["place"])
        role = F.coalesce(edit["role"], original["role"]).alias("role")
        text = or_empty(original["text"]).alias("text")
        return F.struct(
            role, text, edit["edit"].alias("edit"), original["turn"].alias("old_turn")
        )

    return lookup_join(segments, repairs, "question").select(
        "conversation.conv_id",
        "chain",
        "segment",
        "offset",
        sum_over_adjacent(count_skipped_turns).alias("gaps"),
        *map(count_faults, FAULTS),
        sum_over_adjacent(is_invalid_transition).alias("illegal"),
        "cost",
        F.array_join("edits.edit", "").alias("audit"),
        F.transform(
            F.filter("edits", lambda edit: edit["edit"] != DELETE), apply_edit
        ).alias("repaired"),
    )


def _compute_chain_digests(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for chain, segments in groupby(pieces, itemgetter(0)):
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for _, _, audit, transcript in segments:
            audits.append(audit)
            if transcript:
                digest.update(separator + transcript)
                separator = b"\n"
        yield chain, "".join(audits), digest.hexdigest()
