"""Test the corpus pipeline on handcrafted cases. The texts and the credential are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from reelforge.llm import decontamination, mixing, near_duplicates, quality
from reelforge.runtime import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows


def write_corpus(spark, data_dir, docs_df) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    local_table(
        spark, [(1, generate_prose(50, 30))], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    input_rows = [
        (20, generate_prose(1, 200) + " ###" * 12, "a"),
        (21, generate_prose(1, 200), "a"),
        (21, generate_prose(1, 200), "a"),
        (22, generate_prose(1, 195), "b"),
        (23, f"{generate_prose(2, 100)} {generate_prose(50, 12).upper()}", "b"),
        (24, f"{generate_prose(3, 100)} password=hunter2hunter2 end", "b"),
        (None, generate_prose(4, 100), None),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, *input_rows])
    )
    mix = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs_df), str(tmp_path / "out")
    ).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert [
        [row.doc_id for row in df.orderBy("doc_id").collect()] for df in stage_dfs
    ] == [
        [None, 7, 21, 21, 22, 23, 24],
        [None, 7, 21, 23, 24],
        [None, 7, 21, 24],
        [None, 7, 21, 24],
    ]
    assert (
        stage_dfs[-1].filter("doc_id = 24").first().text
        == f"{generate_prose(3, 100)} [REDACTED] end"
    )
    assert (
        sum(len(split_words(row.text)) for row in mix)
        == sum(row.n_words for row in mix)
        == 20_402
    )
    assert sorted(row.epoch for row in mix if row.doc_id == 21) == [1, 2, 3]
    assert all(row.n_chars == len(row.text) and row["size"] == "size" for row in mix)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, make_documents(spark, []))
    ).isEmpty()


EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_prose(1, 50)),
    (20, generate_prose(1, 50)),
    (None, generate_prose(2, 50)),
]
EXPECTED_DOC_IDS = {
    "quality_rules": [7, 20, 20, None],
    "near_duplicates": [*range(8), 20, None],
    "decontamination": [*range(8), 20, 20, None],
    "secret_scan": [*range(8), 20, 20, None],
    "source_mix": [*range(3, 8), 20, 20, None],
}


@pytest.mark.parametrize("name", EXPECTED_DOC_IDS)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name):
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_corpus(spark, tmp_path, docs_df)
    )
    assert_rows(result_df.select("doc_id"), zip(EXPECTED_DOC_IDS[name]))
    blank_rows = [row for row in EDGE_CASE_ROWS[:3] if row[0] in EXPECTED_DOC_IDS[name]]
    assert_rows(result_df.filter("doc_id < 3").select("doc_id", "text"), blank_rows)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_stage_operators_return_one_row_per_input_row(spark, rows):
    docs_df = with_clashing_columns(make_documents(spark, rows))
    report_dfs = [
        quality.assess_quality(docs_df),
        near_duplicates.group_near_duplicates(docs_df),
        decontamination.find_contamination(
            docs_df, local_table(spark, [(1, "one")], "item_id long, text string")
        ),
        mixing.allocate_word_budget(
            docs_df, mixing.assign_cyclic_weights(docs_df, (1,))
        ),
    ]
    for report_df in report_dfs:
        assert_rows(report_df.select("doc_id"), [row[:1] for row in rows])
