"""Tests for quality rules against brute-force counts and ground-truth labels."""

from __future__ import annotations

from collections import Counter

import pytest

from reelforge.errors import JobError
from reelforge.llm import jobs
from reelforge.llm.quality import QualityRule, assess_quality, drop_low_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_table_rows,
    split_words,
)
from tests.support import assert_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    phrase = generate_prose(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        f"{phrase} gap {phrase}\n{phrase}",
        "a\n \n \na\na\r\n<&>",
        "go " * 30_000,
    ]
    counts_df = assess_quality(make_documents(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows(
        counts_df,
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_quality_job_matches_expected_counts_and_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.check_quality(spark, sample_dir).collect()
    }
    for doc in read_table_rows(sample_dir, "documents"):
        row, counts = rows_by_id[doc["doc_id"]], compute_expected_counts(doc["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_table_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_each_rule_flags_only_texts_that_violate_it(spark):
    lines = [generate_prose(seed, 4) for seed in range(12)]
    cases = {
        generate_prose(1, 20): [],
        generate_prose(1, 19): ["n_words"],
        f"{generate_prose(1, 9)} {generate_prose(2, 40)} xx {generate_prose(1, 9)} yy": [],
        f"{generate_prose(1, 9)} {generate_prose(2, 39)} xx {generate_prose(1, 9)} yy": [
            "repeat_word_ratio"
        ],
        generate_prose(1, 30) + " " + "z" * 400: ["mean_word_length"],
        generate_prose(1, 30) + "####": ["symbol_ratio"],
        " ".join(f"word{i}" for i in range(30)): ["stop_word_ratio"],
        generate_prose(1, 30)
        + " "
        + " ".join(map(str, range(100, 120))): ["letterless_word_ratio"],
        generate_prose(1, 30).upper(): ["capital_word_ratio"],
        generate_prose(1, 60) + "\nmenu" * 5: ["dup_line_ratio"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_ratio"],
        "\n".join(f"{line}..." for line in lines): ["ellipsis_line_ratio"],
    }
    result_df = assess_quality(make_documents(spark, list(cases))).select(
        "doc_id", "failed_rules", "kept"
    )
    assert_rows(
        result_df,
        [
            (doc_id, failed_rules, not failed_rules)
            for doc_id, failed_rules in enumerate(cases.values())
        ],
    )


def test_applies_custom_rules_and_rejects_unknown_metrics(spark):
    docs = make_documents(spark, ["one two", "one two three", None])
    assert_rows(
        drop_low_quality(docs, [QualityRule("n_words", 1, 2)]).select("doc_id"), [(0,)]
    )
    assert drop_low_quality(docs, []).count() == 3
    with pytest.raises(JobError, match="beauty"):
        drop_low_quality(docs, [QualityRule("beauty")])


def test_plan_has_no_python_udf_shuffle_or_explode(spark, sample_dir, capsys):
    assess_quality(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Exchange", "Generate"))
