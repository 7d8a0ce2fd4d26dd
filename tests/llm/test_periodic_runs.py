"""Test periodic run detection against brute force over every period and word offset. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelforge.llm import jobs
from reelforge.llm.periodic_runs import (
    DEFAULT_THRESHOLDS,
    RunThresholds,
    collapse_runs,
    find_runs,
)
from reelforge.llm.recompression import RunLengthGrammar
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows


def find_expected_runs(
    words: list[str], thresholds: RunThresholds = DEFAULT_THRESHOLDS
) -> list[tuple]:
    word_ids = np.unique(words, return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // thresholds.min_periods + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end - start + period >= max(
                thresholds.min_words, thresholds.min_periods * period
            ):
                run = words[start : end + period]
                if not any(
                    run[shorter:] == run[:-shorter] for shorter in range(1, period)
                ):
                    runs.append((start, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_expected_runs(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped
    )


def build_expected_report(doc_id: int, words: list[str]) -> tuple:
    runs = find_expected_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), collapse_expected_runs(words, runs)
    metrics = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    return (
        doc_id,
        len(runs),
        *metrics,
        *[hashlib.sha256(text.encode()).hexdigest() for text in texts],
        len(words),
    )


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    if not depth:
        return rng.choices(["a", "A", "é"], k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 5)[: rng.randint(1, 5 * len(unit))]


@given(
    st.lists(
        st.tuples(st.lists(st.integers(2, 4), max_size=4), st.integers(1, 5)),
        max_size=5,
    )
)
def test_grammar_computes_longest_common_extensions(segments):
    text = [0, *(symbol for unit, repeats in segments for symbol in unit * repeats), 1]
    left, right = (indices + 1 for indices in np.triu_indices(len(text) - 1, 1))
    grammar = RunLengthGrammar(np.array(text))
    pairs = list(zip(left, right, strict=True))
    assert grammar.common_prefixes(left, right).tolist() == [
        len(commonprefix([text[a:], text[b:]])) for a, b in pairs
    ]
    suffix_lengths = [
        len(commonprefix([text[a - 1 :: -1], text[b - 1 :: -1]])) for a, b in pairs
    ]
    assert grammar.common_suffixes(left, right).tolist() == suffix_lengths


def test_grammar_of_repetitive_text_is_compact_and_round_trips():
    text = [0, *[2, 3, 3, 4, 2] * 20_000, 1]
    grammar = RunLengthGrammar(np.array(text))

    def expand(symbol: int) -> list[int]:
        if symbol < grammar.n_terminals:
            return [symbol]
        children = [
            child for child, _ in groupby([grammar.first[symbol], grammar.last[symbol]])
        ]
        return [
            terminal for child in children for terminal in expand(child)
        ] * grammar.power[symbol]

    assert grammar.n_symbols < 40 and expand(grammar.n_symbols - 1) == text


@pytest.mark.parametrize(
    "rule", [DEFAULT_THRESHOLDS, RunThresholds(2, 2), RunThresholds(9, 4)]
)
def test_finds_all_nested_and_overlapping_runs(spark, rule):
    rng = random.Random(4)
    fibonacci = [["a"], ["a", "b"]]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [generate_nested_repeats(rng) for _ in range(400)] + [
        fibonacci[-1],
        rng.choices("ab", k=2000),
    ]
    texts += [
        (list("abcdefghij")[:period] * 30)[:size]
        for period in (1, 7, 8, 9)
        for size in range(22, 29)
    ]
    results = find_runs(
        make_documents(spark, [" \n".join(words) for words in texts]).coalesce(2), rule
    ).collect()
    assert (
        len(results) == len(texts) and sum(len(row.runs) > 1 for row in results) > 100
    )
    for doc_id, n_words, runs, collapsed in results:
        words, expected = texts[doc_id], find_expected_runs(texts[doc_id], rule)
        assert (n_words, list(map(tuple, runs)), collapsed) == (
            len(words),
            expected,
            collapse_expected_runs(words, expected),
        )


def test_finds_shortest_and_longest_periods_in_very_long_texts(spark):
    unit = generate_prose(5, 100_000)
    runs_df = find_runs(
        make_documents(spark, ["go " * 400_000, f"first {unit} {unit} {unit} last"])
    )
    assert_rows(
        runs_df.selectExpr("inline(runs)", "collapsed"),
        [(0, 400_000, 1, "go"), (1, 300_000, 100_000, f"first {unit} last")],
    )


def test_report_handles_edge_cases_and_tied_runs(spark):
    tied_text = "x y " * 15 + "then " + "a b c " * 15
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, tied_text, "ha ha " * 24]),
        (None, tied_text),
        (8, tied_text),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows)).selectExpr(
        "*", "1 AS found", "2 AS runs"
    )
    report_df = jobs.build_periodic_run_report(find_runs(docs_df))
    assert_rows(
        report_df,
        [build_expected_report(doc_id, split_words(text)) for doc_id, text in rows],
    )
    assert_rows(
        report_df.filter("doc_id IS NULL").select(report_df.columns[1:6]),
        [(2, 0, 30, 2, 15_000)],
    )
    assert find_runs(make_documents(spark, [])).isEmpty()


def test_collapse_modifies_only_texts_with_periodic_runs(spark):
    docs_df = with_clashing_columns(
        make_documents(
            spark, [None, " two\nlines ", "well " + "and so on\n" * 9 + "and stop"]
        )
    )
    collapsed_df = collapse_runs(docs_df)
    assert collapsed_df.dtypes == docs_df.dtypes
    expected = [(None, None), (" two\nlines ", 11), ("well and so on stop", 19)]
    assert_rows(collapsed_df.select("text", "n_chars"), expected)


def test_collapse_job_returns_documents_table(spark, tmp_path):
    make_documents(
        spark, ["go " + "on and " * 20 + "stop", "no  loop", None]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected = make_documents(spark, ["go on and stop", "no  loop", None]).collect()
    assert_rows(jobs.collapse_periodic_runs(spark, str(tmp_path)), map(tuple, expected))
