"""Run-length grammar built by recompression (Jeż, 2015), with longest common extension (LCE) queries (I, 2017).

Two steps alternate until one symbol is left. Block compression replaces each run of a symbol with a nonterminal.
Pair compression randomly partitions the alphabet into left and right sets, and replaces each left-right pair with
a nonterminal. Both depend only on the symbols, so equal substrings are parsed identically except for a few symbols
at their boundaries. An LCE query therefore takes a logarithmic number of steps, regardless of the match length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class _DirectionalIndex(NamedTuple):
    """Entry points into the parse tree for scanning the text in one ``direction``.

    For each position, stores the largest ``symbol`` that starts there and its remaining ``repeats`` in the block.
    """

    direction: int
    symbol: np.ndarray
    repeats: np.ndarray


class RunLengthGrammar:
    """Grammar for a sequence of small non-negative integers whose first and last values occur nowhere else.

    Each rule expands to a pair of symbols or a run of one symbol, and has a higher id than its children.
    """

    def __init__(self, text: np.ndarray):
        self.n_terminals = self.n_symbols = int(text.max()) + 1
        self._symbols = text.astype(np.int64)
        self._bounds = np.arange(len(text) + 1)
        self._ahead, self._behind = (
            _DirectionalIndex(direction, self._symbols.copy(), np.ones(len(text), int))
            for direction in (1, -1)
        )
        terminals = np.arange(self.n_terminals)
        ones = np.ones(self.n_terminals, np.int64)
        rules = [(terminals, terminals, ones, ones)]
        rng = np.random.default_rng(0)
        while len(self._symbols) > 1:
            rules += [self._compress_blocks(), self._compress_pairs(rng)]
        self.first, self.last, self.power, self.length = map(
            np.concatenate, zip(*rules, strict=True)
        )

    def common_prefixes(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of distinct positions."""
        return self._extensions(positions_a, positions_b, self._ahead, self.first)

    def common_suffixes(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each pair of distinct positions."""
        return self._extensions(
            positions_a - 1, positions_b - 1, self._behind, self.last
        )

    def _extensions(
        self,
        positions_a: np.ndarray,
        positions_b: np.ndarray,
        index: _DirectionalIndex,
        child: np.ndarray,
    ) -> np.ndarray:
        """Run vectorized LCE queries, skipping equal symbols and expanding the higher-id rule on a mismatch."""
        match_lengths, query_ids, positions = (
            np.zeros(len(positions_a), np.int64),
            np.arange(len(positions_a)),
            np.stack([positions_a, positions_b]),
        )
        symbols, repeats = index.symbol[positions], index.repeats[positions]
        while len(query_ids):
            max_symbol = symbols.max(0)
            is_equal = symbols[0] == symbols[1]
            step = is_equal * self.length[max_symbol] * repeats.min(0)
            match_lengths[query_ids] += step
            positions += index.direction * step
            should_expand = symbols == max_symbol
            repeats = np.where(
                is_equal,
                index.repeats[positions],
                np.where(should_expand, self.power[max_symbol], repeats),
            )
            symbols = np.where(
                is_equal,
                index.symbol[positions],
                np.where(should_expand, child[max_symbol], symbols),
            )
            active = np.flatnonzero(is_equal | (max_symbol >= self.n_terminals))
            query_ids, positions, symbols, repeats = (
                state.take(active, -1)
                for state in (query_ids, positions, symbols, repeats)
            )
        return match_lengths

    def _compress_blocks(self) -> tuple[np.ndarray, ...]:
        repeated = np.flatnonzero(self._symbols[1:] == self._symbols[:-1]) + 1
        is_second = np.diff(repeated, prepend=-1) > 1
        block_ids = is_second.cumsum() - 1
        heads = repeated[is_second] - 1
        sizes = np.bincount(block_ids, minlength=len(heads)) + 1
        offsets = repeated - heads[block_ids]
        self._ahead.repeats[self._bounds[repeated]] = sizes[block_ids] - offsets
        self._behind.repeats[self._bounds[repeated] - 1] = offsets
        return self._replace(
            heads, heads + sizes - 1, repeated, second=sizes, powers=sizes
        )

    def _compress_pairs(self, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        factor, offset = rng.integers(-(1 << 63), 1 << 63, 2)
        is_left = self._symbols * factor + offset < 0
        heads = np.flatnonzero(is_left[:-1] > is_left[1:])
        return self._replace(
            heads,
            heads + 1,
            heads + 1,
            second=self._symbols[heads + 1],
            powers=np.ones_like(heads),
        )

    def _replace(
        self,
        heads: np.ndarray,
        tails: np.ndarray,
        drop_indices: np.ndarray,
        second: np.ndarray,
        powers: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Replace each head-to-tail range with a nonterminal keyed by its first symbol and ``second``."""
        encoded = pa.array(self._symbols[heads] << 32 | second).dictionary_encode()
        rule_ids = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[rule_ids] = np.arange(len(rule_ids))
        starts = self._bounds[heads]
        ends = self._bounds[tails + 1]
        rules = (
            self._symbols[heads[representatives]],
            self._symbols[tails[representatives]],
            powers[representatives],
            (ends - starts)[representatives],
        )

        self._symbols[heads] = self._ahead.symbol[starts] = self._behind.symbol[
            ends - 1
        ] = (rule_ids + self.n_symbols)
        self._symbols, self._bounds = np.delete(self._symbols, drop_indices), np.delete(
            self._bounds, drop_indices
        )
        self.n_symbols += len(representatives)
        return rules
