"""Minimum-cost repair of conversation signatures, computed once per distinct suffix.

A *signature* has one symbol per message: its role's initial (``s``, ``u``, ``a``, or ``x`` for any other), in
upper case if the message is truncated, or ``-`` if it must be deleted. The reversed signatures form a directed
acyclic word graph (DAWG) in which equal suffixes share a node. For each state of the role grammar, a node stores
the cost-to-go and the optimal edits, as a linked list that continues in the next node.

Spark deduplicates the signatures and sorts them by suffix. Each task therefore visits a branch of the graph
in depth-first order and only caches the path to its current node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import make_batched_udf

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1
FORCED_DELETE = "-"

# States of the role grammar (s?(ua)+)?. END is a goal that matches any accepting state.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
END = len(STATES)
# Indexed by state: the only role that an edit can assign, and the next state.
_EXPECTED_TRANSITIONS = [
    ("user", AFTER_USER),
    ("user", AFTER_USER),
    ("assistant", AFTER_ASSISTANT),
    ("user", AFTER_USER),
]

_PLAN_SCHEMA = (
    "struct<cost: long, edits: array<struct<edit: string, role: string, place: int>>>"
)


class _EditPath(NamedTuple):
    """A repair as a linked list: total cost, first edit, the role that edit assigns, and the remaining edits."""

    cost: float
    edit: str = ""
    role: str | None = None
    rest: _EditPath | None = None


def question(
    signature: Column | str, start_state: Column, goal_state: Column
) -> Column:
    """Encode a signature and its start and goal states as a repair query key. Shared suffixes sort together."""
    return F.concat(
        goal_state.cast("string"), F.reverse(signature), start_state.cast("string")
    ).alias("question")


def find_min_cost_repairs(queries: DataFrame) -> DataFrame:
    """Return the ``cost`` and ``edits`` for each distinct ``question``, or nulls if its goal is unreachable.

    Each edit has an operation code, the new role if any, and the message index ``place`` (null for insertions).
    Cost ties are broken by the lexicographic order of the operation codes.
    """
    sorted_queries = queries.select("question").distinct().orderBy("question")
    plan = make_batched_udf(lambda: SuffixGraph().answer, _PLAN_SCHEMA)("question")
    return sorted_queries.withColumn("plan", plan).select("question", "plan.*")


class SuffixGraph:
    """Repair query solver. With sorted queries, each node is solved once; ``n_solved`` counts the solved nodes."""

    def __init__(self) -> None:
        self._ending = ""
        self._path = []
        self.n_solved = 0

    def answer(self, query: str) -> tuple[int, list[tuple]] | None:
        suffix_key = query[:-1]
        start_state = int(query[-1])
        del self._path[len(commonprefix([suffix_key, self._ending])) :]
        for symbol in suffix_key[len(self._path) :]:
            self._path.append(
                _build_predecessor_node(self._path[-1], symbol)
                if self._path
                else _build_terminal_node(int(symbol))
            )
            self.n_solved += 1
        self._ending, best = suffix_key, self._path[-1][start_state]
        return None if best.cost == math.inf else (best.cost, list(_iter_edits(best)))


def _build_terminal_node(goal_state: int) -> list[_EditPath]:
    if goal_state == END:
        return _with_insertions(
            [
                _EditPath(0 if state in (START, AFTER_ASSISTANT) else math.inf)
                for state in STATES
            ]
        )
    return [_EditPath(0 if state == goal_state else math.inf) for state in STATES]


def _build_predecessor_node(node: list[_EditPath], symbol: str) -> list[_EditPath]:
    def iter_candidates(state: int) -> Iterator[_EditPath]:
        yield _EditPath(
            EDIT_COSTS[DELETE] + node[state].cost, DELETE, None, node[state]
        )
        if symbol == FORCED_DELETE:
            return
        (role, next_state), role_initial, truncation_cost = (
            _EXPECTED_TRANSITIONS[state],
            symbol.lower(),
            TRUNCATION_COST * symbol.isupper(),
        )
        edit, new_role = (KEEP, None) if role_initial == role[0] else (REROLE, role)
        yield _EditPath(
            EDIT_COSTS[edit] + truncation_cost + node[next_state].cost,
            edit,
            new_role,
            node[next_state],
        )
        if state == START and role_initial == "s":
            yield _EditPath(
                EDIT_COSTS[KEEP] + truncation_cost + node[AFTER_SYSTEM].cost,
                KEEP,
                None,
                node[AFTER_SYSTEM],
            )

    # A state's candidates start with different operation codes, so min() only compares cost and first code.
    return _with_insertions([min(iter_candidates(state)) for state in STATES])


def _with_insertions(node: list[_EditPath]) -> list[_EditPath]:
    """Relax insertion edges. Inserting a full exchange is never optimal, so one pass in this order is enough."""
    for state in (AFTER_USER, AFTER_ASSISTANT, START, AFTER_SYSTEM):
        role, next_state = _EXPECTED_TRANSITIONS[state]
        node[state] = min(
            node[state],
            _EditPath(
                EDIT_COSTS[INSERT] + node[next_state].cost,
                INSERT,
                role,
                node[next_state],
            ),
        )
    return node


def _iter_edits(path: _EditPath) -> Iterator[tuple]:
    position = 0
    while path.rest is not None:
        yield path.edit, path.role, None if path.edit == INSERT else position
        position = position + (path.edit != INSERT)
        path = path.rest
