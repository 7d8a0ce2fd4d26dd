"""Test conversation repair against a brute-force search over edit sequences. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from reelforge.llm import jobs
from reelforge.llm.conversation_repair import (
    FAULTS,
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from reelforge.llm.repair_dawg import END, START, SuffixGraph
from reelforge.runtime import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_table_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows

TURNS = "conv_id long, turn long, role string, text string"


def find_faults(messages: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for role, text in messages:
        flags = (
            not split_words(text),
            (role, text) in seen,
            not "".join(split_words(text)).endswith((".", "!", "?")),
        )
        faults.append(
            next(
                (
                    fault
                    for fault, applies in zip(FAULTS, flags, strict=True)
                    if applies
                ),
                None,
            )
        )
        seen.add((role, text))
    return faults


def brute_force_repair(messages: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Find the cheapest edit sequence that yields a valid role order, breaking ties lexicographically."""
    faults = find_faults(messages)
    frontier = [(0, "", 0, "", [])]
    visited = {}
    while True:
        cost, audit, position, initials, repaired = heapq.heappop(frontier)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or visited.setdefault((position, initials[-1:]), audit) != audit
        ):
            continue
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((3, "D", 1, []))
            if faults[position] in (None, "truncated"):
                penalty, text = (
                    int(faults[position] == "truncated"),
                    messages[position][1],
                )
                edits.append((penalty, "K", 1, [messages[position]]))
                edits += [
                    (2 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, opcode, consumed, added in edits:
            roles = initials + "".join(role[:1] or "?" for role, _ in added)
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + opcode,
                    position + consumed,
                    roles,
                    repaired + added,
                ),
            )


def group_sorted_turns(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row))
        for key, turns in conversations.items()
    }


def reference_report(rows: list[tuple]) -> list[tuple]:
    report = []
    for conv_id, turns in group_sorted_turns(rows).items():
        turn_numbers, messages = {row[0] for row in turns} - {None}, [
            row[1:] for row in turns
        ]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid = sum(
            prev[:1] + curr[:1] not in ("su", "ua", "au")
            for (prev, _), (curr, _) in pairwise(messages)
        )
        cost, audit, repaired = brute_force_repair(messages)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report.append(
            (
                conv_id,
                gaps,
                *map(find_faults(messages).count, FAULTS),
                n_invalid,
                cost,
                audit,
                digest,
            )
        )
    return report


def random_turns(seed: int, sizes: list[int]) -> list[tuple]:
    rng, rows = random.Random(seed), []
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    for conv_id, size in enumerate(sizes):
        for _ in range(size):
            turn = None if rng.random() < 0.05 else rng.randrange(-1, 2 * size)
            text = f"line {rng.randrange(size)}{rng.choice(['.', '.', '! ', '?', '', '. so'])}"
            rows.append(
                (
                    conv_id or None,
                    turn,
                    rng.choice(roles),
                    rng.choice([text] * 18 + [None, " \n"]),
                )
            )
    return rows + rng.sample(rows, len(rows) // 20)


def test_repairs_match_hand_computed_results(spark):
    roles = ["system", "user", "user", "user", "assistant", "user"]
    texts = ["Be brief.", "Hi?", "Hi?", "Hello", " ", "Bye."]
    rows = [
        *zip([7] * 6, range(0, 12, 2), roles, texts, strict=True),
        (8, 0, "user", "Anyone?"),
    ]
    repairs_df = repair_conversations(local_table(spark, rows, TURNS))
    # KKDRDKI also costs 11, but loses the lexicographic tie-break.
    expected = [(7, 5, 1, 1, 1, 2, 11, "KKDDDR"), (8, 0, 0, 0, 0, 0, 2, "KI")]
    assert_rows(build_repair_report(repairs_df).drop("repaired_sha256"), expected)
    expected = [
        (7, 0, "system", "Be brief.", "K", 0),
        (7, 1, "user", "Hi?", "K", 2),
        (7, 2, "assistant", "Bye.", "R", 10),
        (8, 0, "user", "Anyone?", "K", 0),
        (8, 1, "assistant", "", "I", None),
    ]
    assert_rows(get_repaired_turns(repairs_df), expected)


def test_suffix_graph_matches_brute_force_and_solves_each_suffix_once():
    signatures = [
        "".join(symbols)
        for size in range(5)
        for symbols in product("suaxSUA-", repeat=size)
    ]
    graph = SuffixGraph()
    for query, signature in sorted(
        (f"{END}{sig[::-1]}{START}", sig) for sig in signatures
    ):
        texts = [
            "" if symbol == "-" else f"{index}{'.' * symbol.islower()}"
            for index, symbol in enumerate(signature)
        ]
        cost, edits = graph.answer(query)
        expected = brute_force_repair(list(zip(signature.lower(), texts, strict=True)))
        assert (cost, "".join(edit for edit, *_ in edits)) == expected[:2], signature
    assert graph.n_solved == len(signatures)


@pytest.mark.parametrize("segment_rows", [1, 1024])
def test_random_conversations_match_reference_for_any_segment_size(spark, segment_rows):
    rows = random_turns(1, [6, 90, 300] + [1, 2, 3, 5, 8, 13] * 40)
    repairs_df = repair_conversations(local_table(spark, rows, TURNS), segment_rows)
    assert_rows(build_repair_report(repairs_df), reference_report(rows))
    expected = [
        (conv_id, turn, *message)
        for conv_id, turns in group_sorted_turns(rows).items()
        for turn, message in enumerate(
            brute_force_repair([row[1:] for row in turns])[2]
        )
    ]
    assert_rows(get_repaired_turns(repairs_df).drop("edit", "old_turn"), expected)


def test_skewed_conversation_is_segmented_even_with_duplicate_rows(spark, either_plan):
    rows = random_turns(2, [40, 3, 4]) + [(None, 5, "user", "Again.")] * 400
    rows += [(9, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    turns_df = with_clashing_columns(local_table(spark, rows, TURNS)).selectExpr(
        "*", "1 AS weight", "2 AS conversation"
    )
    repairs_df = repair_conversations(turns_df, segment_rows=16)
    assert_rows(build_repair_report(repairs_df), reference_report(rows))
    assert repairs_df.selectExpr("max(length(replace(audit, 'I')))").first()[0] == 16


def test_empty_input_returns_empty_results(spark):
    repairs_df = repair_conversations(local_table(spark, [], TURNS))
    assert (
        build_repair_report(repairs_df).isEmpty()
        and get_repaired_turns(repairs_df).isEmpty()
    )


def test_job_writes_conversations_with_valid_role_order(spark, sample_dir, tmp_path):
    rows = [tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")]
    assert_rows(
        jobs.repair_conversations(spark, sample_dir, str(tmp_path)),
        reference_report(rows),
    )
    saved = group_sorted_turns(
        [tuple(row.values())[:4] for row in read_table_rows(tmp_path, "conversations")]
    )
    assert saved and all(
        re.fullmatch("s?(ua)+", "".join(row[1][0] for row in turns))
        for turns in saved.values()
    )
