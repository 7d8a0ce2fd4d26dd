"""Learns the format of a set of strings as a probabilistic automaton (Carrasco and Oncina's ALERGIA, 1994)."""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple

END, _RARE = "", "rare"
# A symbol gets its own branch if it reaches the minimum count and either this share of the node's examples or this
# multiple of the mean count. Other symbols are pooled, together with the smallest branch if the pool is too small.
# This leaves enough examples to recognise a random segment.
_LEAST_BRANCH = 12
_BRANCH_SHARE = 1 / 8
_BRANCH_EXCESS = 3
# Number of symbols to look ahead when comparing states.
_LOOKAHEAD = 8
# Smoothing: once a state has seen enough members of a character class, unseen members get a pseudocount.
_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_LEAST_MEMBERS = 3
_UNSEEN_COUNT = 0.5
# Penalty in bits for each halving of a string's length relative to the shortest example.
_BITS_PER_HALVING = 32


class FormatAutomaton(NamedTuple):
    """A probabilistic automaton starting at state 0. Each state maps a symbol to (next state, cost in bits).

    Loops do not track length, so the minimum example length is stored separately. The cost of longer strings
    is determined by the loops' termination probabilities.
    """

    states: list[dict[str, tuple[int, float]]]
    shortest: int

    def bits(self, token: str) -> float:
        """Return the negative log2-likelihood of a non-empty string, or infinity if the automaton rejects it."""
        state = 0
        total = _BITS_PER_HALVING * max(math.log2(self.shortest / len(token)), 0)
        for symbol in chain(token, [END]):
            if symbol not in self.states[state]:
                return math.inf
            state, cost = self.states[state][symbol]
            total += cost
        return total


class _PrefixTreeNode:
    """A prefix tree node holding the examples that share a path for their first ``depth`` symbols."""

    def __init__(self, examples: list[str], depth: int = 0) -> None:
        self._examples, self._depth = examples, depth
        self.visits, self.counts = len(examples), Counter(
            map(self._next_symbol, examples)
        )
        min_count = max(
            _LEAST_BRANCH,
            self.visits * min(_BRANCH_SHARE, _BRANCH_EXCESS / len(self.counts)),
        )
        self._branching = [
            symbol for symbol, count in self.counts.most_common() if count >= min_count
        ]
        if (
            self._branching
            and 0
            < self.visits - sum(map(self.counts.get, self._branching))
            < _LEAST_BRANCH
        ):
            self._branching.pop()

    @cached_property
    def successors(self) -> dict[str, _PrefixTreeNode]:
        """Child nodes by symbol, built lazily so a long example does not hold one node per symbol at once."""
        branches = defaultdict(list)
        for example in self._examples:
            if symbol := self._next_symbol(example):
                branches[symbol if symbol in self._branching else _RARE].append(example)
        return {
            symbol: _PrefixTreeNode(branch, self._depth + 1)
            for symbol, branch in branches.items()
        }

    def after(self, symbol: str) -> _PrefixTreeNode | None:
        return self.successors.get(symbol, self.successors.get(_RARE))

    def _next_symbol(self, example: str) -> str:
        return example[self._depth : self._depth + 1]


def infer_format(
    examples: Sequence[str], significance: float = 0.001
) -> FormatAutomaton:
    """Build a prefix tree from the examples and merge states with indistinguishable suffix distributions.

    Uses red-blue state merging, processing the most visited frontier state first. Each is merged into the
    compatible red (retained) state with the highest likelihood, or promoted to red if there is none. A fixed
    prefix therefore stays a chain, while a random body becomes a loop.
    """
    red_states = {_PrefixTreeNode(sorted(examples)): 0}
    while frontier := _get_frontier(red_states):
        parent, symbol = max(
            frontier, key=lambda edge: edge[0].successors[edge[1]].visits
        )
        state = parent.successors[symbol]
        candidates = sorted(
            red_states, key=lambda other: -_log_likelihood(state, other)
        )
        merge_target = next(
            (
                other
                for other in candidates
                if _are_compatible(other, state, significance)
            ),
            None,
        )
        if merge_target is None:
            red_states[state] = len(red_states)
        else:
            parent.successors[symbol] = merge_target
            _merge_subtree(state, merge_target)
    return FormatAutomaton(
        [_compute_transitions(state, red_states) for state in red_states],
        min(map(len, examples)),
    )


def _compute_transitions(
    state: _PrefixTreeNode, state_ids: dict[_PrefixTreeNode, int]
) -> dict[str, tuple[int, float]]:
    """Return a state's transitions with smoothed costs.

    Unseen members of a character class go to the same next state as its most frequent member.
    """
    counts, fallbacks = dict(state.counts), {}
    for char_class in _CLASSES:
        if sum(char in counts for char in char_class) >= _LEAST_MEMBERS:
            unseen = [char for char in char_class if char not in counts]
            fallbacks |= dict.fromkeys(
                unseen, max(char_class, key=state.counts.__getitem__)
            )
            counts |= dict.fromkeys(unseen, _UNSEEN_COUNT)
    total = sum(counts.values())
    return {
        symbol: (
            state_ids[state.after(fallbacks.get(symbol, symbol)) or state],
            math.log2(total / count),
        )
        for symbol, count in counts.items()
    }


def _get_frontier(
    red_states: dict[_PrefixTreeNode, int],
) -> list[tuple[_PrefixTreeNode, str]]:
    """Return the transitions from red states to unprocessed prefix tree nodes."""
    return [
        (state, symbol)
        for state in red_states
        for symbol, child in state.successors.items()
        if child not in red_states
    ]


def _log_likelihood(state: _PrefixTreeNode, model: _PrefixTreeNode) -> float:
    return sum(
        count * math.log(model.counts[symbol] / model.visits + 1e-4)
        for symbol, count in state.counts.items()
    )


def _are_compatible(
    red_state: _PrefixTreeNode, subtree: _PrefixTreeNode, significance: float
) -> bool:
    """Return whether two states' next-symbol distributions show no significant difference within the lookahead."""
    stack = [(red_state, subtree, _LOOKAHEAD)]
    while stack:
        left, right, depth = stack.pop()
        if _distributions_differ(left.counts, right.counts, significance):
            return False
        next_steps = [
            (left.after(symbol), child, depth - 1)
            for symbol, child in right.successors.items()
        ]
        stack += [step for step in next_steps if step[0] and depth > 1]
    return True


def _distributions_differ(left: Counter, right: Counter, significance: float) -> bool:
    """Run likelihood-ratio tests for a large deviation in one symbol or small deviations across many.

    ``END`` is excluded, since otherwise a fixed-length body could never become a loop.
    """
    table = [
        (left[symbol], right[symbol])
        for symbol in sorted(left | right)
        if symbol != END
    ]
    left_total = left.total() - left[END]
    right_total = right.total() - right[END]
    threshold = -math.log(significance)
    return _log_likelihood_ratio(table) > len(table) / 2 + math.sqrt(
        len(table) * threshold
    ) + threshold or any(
        _log_likelihood_ratio([(a, b), (left_total - a, right_total - b)])
        > threshold + math.log(len(table))
        for a, b in table
    )


def _log_likelihood_ratio(table: list[tuple[int, int]]) -> float:
    """Return the log-likelihood ratio of separate versus pooled distributions for a two-column contingency table."""

    def max_log_likelihood(counts: Sequence[int]) -> float:
        return sum(count * math.log(count) for count in counts if count) - sum(
            counts
        ) * math.log(sum(counts) or 1)

    return sum(map(max_log_likelihood, zip(*table, strict=True))) - max_log_likelihood(
        list(map(sum, table))
    )


def _merge_subtree(subtree: _PrefixTreeNode, target: _PrefixTreeNode) -> None:
    """Add a subtree's counts to the states reached by the same paths from ``target``."""
    stack = [(subtree, target)]
    while stack:
        source, destination = stack.pop()
        destination.visits += source.visits
        destination.counts.update(source.counts)
        for symbol, child in source.successors.items():
            if successor := destination.after(symbol):
                stack.append((child, successor))
            else:
                destination.successors[symbol] = child
        source.successors.clear()
