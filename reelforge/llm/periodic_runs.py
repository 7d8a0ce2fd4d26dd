"""Detect and collapse periodic runs (consecutively repeated word sequences) of any period.

A *run* of period q contains a minimum number of consecutive words that equal the word q positions later. A sampling
grid with that number as its stride hits every such run, and the grids for all periods total only about n log n
positions. At each position, a ``recompression`` grammar gives the exact extent of the repetition in both directions.

Each task processes its own partition in batches of several short texts or one long text. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.llm.corpus import or_empty, pack_documents, unpack_documents
from reelforge.llm.recompression import RunLengthGrammar

_RUN_SCAN_SCHEMA = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
# Batch size limits that keep intermediate arrays small enough for the CPU cache.
_BYTES_AT_ONCE, _POINTS_AT_ONCE = 1 << 20, 1 << 18


class RunThresholds(NamedTuple):
    """Minimum word count (``min_words``) and number of full periods (``min_periods``) required for a run."""

    min_words: int = 24
    min_periods: int = 3


DEFAULT_THRESHOLDS = RunThresholds()


def find_runs(
    docs: DataFrame, thresholds: RunThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` (sorted by start, then period) and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace, compared without normalisation, and indexed from 0. Each run has a
    ``start``, a ``length`` and its smallest ``period``, and is maximal in both directions. Runs may overlap or nest.
    The collapsed text omits every word that falls in a run after its first period, and is joined with single spaces.

    A null or blank text has no runs and collapses to an empty string. Rows are processed independently, so duplicate
    rows and null ids do not affect the result. Other columns are ignored, and empty input gives an empty result.
    """
    return docs.select("doc_id", _scan_text_column(thresholds).alias("found")).select(
        "doc_id", "found.*"
    )


def collapse_runs(
    docs: DataFrame, thresholds: RunThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Replace each text that contains a run with its ``collapsed`` form. Other texts, including nulls, are unchanged."""
    text = F.when(F.size("found.runs") > 0, F.col("found.collapsed")).otherwise(
        F.col("doc.text")
    )
    return unpack_documents(
        pack_documents(docs, found=_scan_text_column(thresholds)), text
    )


def most_repetitive_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are no runs."""

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repetitive)


def _scan_text_column(thresholds: RunThresholds) -> Column:
    if thresholds.min_periods < 2:
        raise JobError(
            f"A run must hold its period at least twice, not {thresholds.min_periods} times."
        )

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _slice_by_weight(
                pc.binary_length(texts).to_numpy() + 1, _BYTES_AT_ONCE
            ):
                yield _scan_batch(texts[chunk], thresholds)

    return F.arrow_udf(scan_batches, _RUN_SCAN_SCHEMA)(or_empty("text"))


def _scan_batch(texts: pa.Array, thresholds: RunThresholds) -> pa.StructArray:
    """Scan a batch of texts using one shared grammar. A unique sentinel precedes each text and follows the last."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    word_text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_counts = np.bincount(word_text_indices, minlength=len(texts))
    encoded_words = words.dictionary_encode()
    sentinel_positions = _cumulative_offsets(word_counts + 1)
    word_positions = np.arange(len(words)) + word_text_indices + 1
    symbols = np.empty(sentinel_positions[-1] + 1, np.int32)
    symbols[word_positions], symbols[sentinel_positions] = encoded_words.indices, len(
        encoded_words.dictionary
    ) + np.arange(len(sentinel_positions))

    start, length, period = _detect_runs(symbols, sentinel_positions, thresholds)
    run_text_indices = np.searchsorted(sentinel_positions, start) - 1
    runs = pa.StructArray.from_arrays(
        [start - sentinel_positions[run_text_indices] - 1, length, period],
        ["start", "length", "period"],
    )
    start_counts, end_counts = (
        np.bincount(start + offset, minlength=len(symbols))
        for offset in (period, length)
    )
    keep_mask = (start_counts - end_counts).cumsum()[word_positions] == 0

    def group_by_text(values: pa.Array, text_indices: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            _cumulative_offsets(np.bincount(text_indices, minlength=len(texts))), values
        )

    collapsed = pc.binary_join(
        group_by_text(words.filter(keep_mask), word_text_indices[keep_mask]),
        pa.scalar(" ", words.type),
    )
    return pa.StructArray.from_arrays(
        [word_counts, group_by_text(runs, run_text_indices), collapsed],
        ["n_words", "runs", "collapsed"],
    )


def _detect_runs(
    symbols: np.ndarray, sentinel_positions: np.ndarray, thresholds: RunThresholds
) -> np.ndarray:
    """Return the starts, lengths and periods of all runs between sentinels, sorted by start, then period."""
    grammar = RunLengthGrammar(symbols)
    run_batches = [np.empty((3, 0), np.int64)]
    for position, period, stride in _iter_candidate_positions(
        symbols, sentinel_positions, thresholds
    ):
        suffix_length = grammar.common_suffixes(position, position + period)
        # Keep only the first grid position in each repetition to avoid reporting it twice.
        position, period, stride, suffix_length = (
            column[suffix_length < stride]
            for column in (position, period, stride, suffix_length)
        )
        match_length = suffix_length + grammar.common_prefixes(
            position, position + period
        )
        run_batches.append(
            np.stack([position - suffix_length, match_length + period, period])[
                :, match_length >= stride
            ]
        )
    # A run also matches at multiples of its period. Periods are tried in ascending order, so keep the first match.
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.unique(runs[0] << 32 | runs[1], return_index=True)[1]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_candidate_positions(
    symbols: np.ndarray, sentinel_positions: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of (position, period, stride) for grid positions whose word recurs one period later."""
    word_counts = np.diff(sentinel_positions) - 1
    text_indices, period = _expand_group_indices(
        np.where(
            word_counts >= thresholds.min_words,
            word_counts // thresholds.min_periods,
            0,
        )
    )
    stride = np.maximum(thresholds.min_words, thresholds.min_periods * period) - period
    origin = sentinel_positions[text_indices]
    n_positions = (word_counts[text_indices] - period) // stride
    for chunk in _slice_by_weight(n_positions, _POINTS_AT_ONCE):
        grid_indices, ordinals = _expand_group_indices(n_positions[chunk])
        grid_indices += chunk.start
        position = origin[grid_indices] + ordinals * stride[grid_indices]
        match_indices = np.flatnonzero(
            symbols[position] == symbols[position + period[grid_indices]]
        )
        yield position[match_indices], period[grid_indices[match_indices]], stride[
            grid_indices[match_indices]
        ]


def _cumulative_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, sizes.cumsum())


def _expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and 1-based position within its group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(1, len(group_indices) + 1)
        - _cumulative_offsets(sizes)[group_indices],
    )


def _slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is at most ``limit``."""
    boundaries = np.flatnonzero(
        np.diff(_cumulative_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(weights)])
    )
