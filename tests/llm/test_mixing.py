"""Test source mixing against hand-computed targets and a sequential reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from reelforge.llm import jobs
from reelforge.llm.mixing import (
    allocate_word_budget,
    assign_cyclic_weights,
    mix_documents,
)
from reelforge.runtime import local_table
from tests.llm.support import (
    make_documents,
    generate_prose,
    read_table_rows,
    split_words,
)
from tests.support import assert_rows

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents(
        spark,
        [
            (doc_id, "x", source)
            for doc_id, source in enumerate(["é", None, "a", "Z", "", "a"])
        ],
    )
    assert_rows(
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        [("", 5.0), ("Z", 2.0), ("a", 1.0), ("é", 5.0), (None, 2.0)],
    )


def test_budget_above_caps_is_redistributed_and_targets_are_met_exactly(
    spark, either_plan
):
    sizes = {"a": [4, 6], "b": [30, 30], "c": [31] * 30, "d": [0], None: [0]}
    doc_specs = [
        (size, source) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    docs_df = make_documents(
        spark,
        [
            (doc_id, generate_prose(doc_id, size) or None, source)
            for doc_id, (size, source) in enumerate(doc_specs)
        ],
    )
    rows = allocate_word_budget(
        docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))
    ).collect()

    assert {row.source: row.target for row in rows} == {
        "a": 30,
        "b": 180,
        "c": 790,
        "d": 0,
        None: 0,
    }
    assert all(
        row.source_size == sum(sizes[row.source]) and row.taken <= 3 * row.size
        for row in rows
    )
    assert Counter(row.taken for row in rows if row.source == "c") == {
        31: 25,
        15: 1,
        0: 4,
    }
    assert sum(row.taken for row in rows) == 1000
    assert_rows(
        allocate_word_budget(
            docs_df.repartition(5), assign_cyclic_weights(docs_df, (5, 2, 1))
        ),
        rows,
    )


def test_mix_repeats_epochs_and_truncates_last_copy_at_word_boundary(spark):
    docs_df = make_documents(
        spark,
        [
            (1, " one\ttwo  three\nfour ", None),
            (2, "left out", "other"),
            (3, None, None),
        ],
    )
    mixed_df = mix_documents(
        docs_df, local_table(spark, [(None, 1.0)], WEIGHTS_SCHEMA), total_words=11
    )
    full_text = " one\ttwo  three\nfour "
    expected = [
        (1, full_text, 21, 1, 4),
        (1, full_text, 21, 2, 4),
        (1, " one\ttwo  three", 15, 3, 3),
    ]
    assert_rows(
        mixed_df.select("doc_id", "text", "n_chars", "epoch", "n_words"), expected
    )


def test_duplicate_rows_split_budget_evenly_up_to_epoch_cap(spark):
    docs_df = make_documents(spark, [(None, generate_prose(1, 10))] * 3)
    weights_df = local_table(spark, [("web", 1.0)], WEIGHTS_SCHEMA)
    assert [
        row.taken
        for row in allocate_word_budget(docs_df, weights_df, total_words=43).collect()
    ] == [14] * 3
    assert [
        row.taken
        for row in allocate_word_budget(docs_df, weights_df, total_words=999).collect()
    ] == [30] * 3


def test_job_meets_targets_and_sampling_depends_on_seed(spark, sample_dir):
    mix, other_mix = (
        jobs.mix_sources(spark, sample_dir, seed).toPandas().set_index("doc_id")
        for seed in (0, 1)
    )
    assert mix["size"].to_dict() == {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in read_table_rows(sample_dir, "documents")
    }
    source_totals = mix.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (source_totals["taken"] - source_totals["target"]).abs().max() <= 0.5
    assert source_totals["target"].sum() == pytest.approx(mix["size"].sum())
    assert mix["taken"].to_dict() != other_mix["taken"].to_dict()


def test_mix_matches_sequential_allocation(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    queues, expected = defaultdict(list), []
    for doc in docs_df.orderBy(F.xxhash64(F.lit(0), "doc_id", "text")).collect():
        queues[doc.source].append((doc.doc_id, len(split_words(doc.text))))
    sizes = {source: sum(size for _, size in queue) for source, queue in queues.items()}
    weights = dict(zip(sorted(queues), cycle((5, 2, 1))))
    targets = {}
    for source in sorted(queues, key=lambda source: sizes[source] / weights[source]):
        remaining = sum(sizes.values()) - sum(targets.values())
        share = weights[source] / sum(
            weight for other, weight in weights.items() if other not in targets
        )
        targets[source] = min(remaining * share, 3.0 * sizes[source])
    for source, queue in queues.items():
        budget, allocated = int(targets[source] + 0.5), Counter()
        for doc_id, size in queue * 3:
            allocated[doc_id] += min(size, budget)
            budget -= min(size, budget)
        expected += [
            (doc_id, targets[source], count) for doc_id, count in allocated.items()
        ]
    assert_rows(
        jobs.mix_sources(spark, sample_dir).select("doc_id", "target", "taken"),
        expected,
    )
