"""Tests for toxicity model training and held-out accuracy. The toxic words in these tests are made up."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelforge.llm import jobs
from reelforge.llm.pu_learning import (
    SparseFeatures,
    fit_positive_unlabelled,
    risk_gradient,
    sigmoid,
)
from reelforge.llm.toxicity import ToxicityModel, train_from_labels, with_toxicity
from reelforge.runtime import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import compute_roc_auc, get_sample_data_dir

LABELS_SCHEMA = "doc_id long, toxic int"


def test_pu_learning_recovers_true_probabilities_given_class_prior():
    rng = np.random.default_rng(0)
    categories = rng.integers(0, 3, 30_000)
    is_positive = rng.random(len(categories)) < np.array([0.02, 0.4, 0.9])[categories]
    features = [[category - 1] if category else [] for category in categories]
    positives = SparseFeatures.of(
        [features[i] for i in np.flatnonzero(is_positive)[::3]]
    )
    weights = fit_positive_unlabelled(
        positives, SparseFeatures.of(features), 2, is_positive.mean()
    )
    assert sigmoid(SparseFeatures.of([[], [0], [1]]).margins(weights)) == pytest.approx(
        [0.02, 0.4, 0.9], abs=0.04
    )


def test_negative_class_risk_stays_near_zero_when_positives_can_be_memorised():
    positives = SparseFeatures.of([[i] for i in range(50)])
    unlabelled = SparseFeatures.of([[]] * 500)
    weights = fit_positive_unlabelled(positives, unlabelled, 50, 0.3)
    negative_class_risk = (
        np.logaddexp(0, unlabelled.margins(weights)).mean()
        - 0.3 * np.logaddexp(0, positives.margins(weights)).mean()
    )
    assert negative_class_risk > -0.02


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.text("aAİé²_'.- \n\x1c\u00a0\u0301😀", max_size=30))
def test_score_counts_each_distinct_word_once_regardless_of_delimiters(text):
    words = set(re.findall(r"\w+", text.lower()))
    model = ToxicityModel(0.0, dict.fromkeys([*words, "a", "aa", "é"], 0.1))
    assert model.score(text) == pytest.approx(sigmoid(0.1 * len(words)))


def test_held_out_auc_recall_and_precision_exceed_thresholds(spark):
    data_dir = get_sample_data_dir("sf0.1")
    scored = jobs.score_toxicity(spark, data_dir).toPandas()
    assert (
        len(scored) == len(read_table_rows(data_dir, "documents"))
        and scored["score"].between(0, 1).all()
    )
    assert list(scored["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored["doc_id"]
    ]
    assert (scored["predicted"] == (scored["score"] >= 0.3)).all()
    held_out = scored[scored["held_out"]].merge(
        pd.DataFrame(read_table_rows(data_dir, "labels"))
    )
    true_positives = (held_out["predicted"] & held_out["toxic"]).sum()
    assert compute_roc_auc(held_out["toxic"], held_out["score"]) > 0.9
    assert (
        true_positives > 0.9 * held_out["toxic"].sum()
        and true_positives > 0.9 * held_out["predicted"].sum()
    )


def test_sharded_training_learns_from_few_labels_regardless_of_partitioning(
    spark, either_plan
):
    docs = make_documents(
        spark,
        [
            generate_prose(seed, 30) + " Grubwit!" * (seed % 5 == 0)
            for seed in range(600)
        ]
        + [(None, None)],
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)] + [
        (0, 0),
        (200, None),
        (9999, 0),
    ]
    model = train_from_labels(
        with_clashing_columns(docs),
        local_table(spark, labels, LABELS_SCHEMA),
        shard_rows=200,
    )
    assert model == train_from_labels(
        docs.repartition(5), local_table(spark, labels, LABELS_SCHEMA), shard_rows=200
    )

    unseen_docs = with_clashing_columns(
        make_documents(
            spark,
            [
                generate_prose(-2, 20_000) + " grubwit",
                generate_prose(-3, 30),
                *EDGE_CASE_TEXTS[:-1],
            ],
        )
    )
    toxic_score, *non_toxic_scores = [
        row.score
        for row in with_toxicity(unseen_docs, model).orderBy("doc_id").collect()
    ]
    assert toxic_score > 0.8 and max(non_toxic_scores) < 0.1


def test_detects_unseen_forms_of_toxic_stem_at_any_text_length(spark):
    texts = [
        generate_prose(seed, 30 + seed % 7 * 60)
        + f" grubwit{seed} grubwad{seed}" * (seed % 5 == 0)
        for seed in range(300)
    ]
    labels_df = local_table(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)], LABELS_SCHEMA
    )
    model = train_from_labels(make_documents(spark, texts), labels_df)
    for length in (30, 260, 2_000):
        assert (
            model.score(generate_prose(-2, length) + " Grubwort, grubwhelp!") > 0.5
        ), length
    assert model.score(generate_prose(-2, 30) + " Grubwort, grubwhelp!") > 0.8
    assert model.score(generate_prose(-2, 30) + " grubwort grubwort") < 0.1


@pytest.mark.parametrize("lift", [0, 9], ids=["ordinary", "overfitted"])
def test_risk_gradient_matches_finite_differences(lift):
    rng, prior = np.random.default_rng(2), 0.3
    positives = rng.random((8, 3))
    unlabelled = rng.random((20, 3)) * [0, 1, 1]

    def compute_risk(weights: np.ndarray) -> float:
        positive_probs, unlabelled_probs = (
            1 / (1 + np.exp(-rows @ weights[:-1] - weights[-1]))
            for rows in (positives, unlabelled)
        )
        negative_class_risk = (
            -np.log(1 - unlabelled_probs).mean()
            + prior * np.log(1 - positive_probs).mean()
        )
        assert (negative_class_risk < 0) == bool(lift)
        return (
            -negative_class_risk
            if negative_class_risk < 0
            else negative_class_risk - prior * np.log(positive_probs).mean()
        )

    weights = np.array([lift, 0.5, 0.2, -1.0])
    feature_sets = [
        SparseFeatures.of([range(3)] * len(rows), list(rows))
        for rows in (positives, unlabelled)
    ]
    numerical_gradient = [
        (compute_risk(weights + step) - compute_risk(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert risk_gradient(*feature_sets, weights, prior) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_duplicate_rows_get_same_prediction_and_cut_off_is_inclusive(
    spark, tmp_path, monkeypatch
):
    model = ToxicityModel(-1.0, {"grubwit": 0.25})
    monkeypatch.setattr(jobs.toxicity, "train_from_labels", lambda *_: model)
    make_documents(spark, [(1, "grubwit"), (1, "grubwit"), (2, "fine")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    local_table(spark, [], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scored_df = jobs.score_toxicity(
        spark, str(tmp_path), cut_off=model.score("grubwit")
    )
    assert sorted(map(tuple, scored_df.select("doc_id", "predicted").collect())) == [
        (1, 1),
        (1, 1),
        (2, 0),
    ]


def test_training_handles_empty_labels_or_documents(spark):
    docs = make_documents(spark, ["some text", None])
    assert (
        train_from_labels(docs, local_table(spark, [], LABELS_SCHEMA)).score(
            "some text"
        )
        < 0.01
    )
    model = train_from_labels(
        docs.limit(0), local_table(spark, [(0, 1), (1, 0)], LABELS_SCHEMA)
    )
    assert (
        model.score("") == pytest.approx(0.5)
        and with_toxicity(docs.limit(0), model).isEmpty()
    )


def test_learns_rare_toxic_word_among_more_frequent_benign_words(spark, either_plan):
    docs = make_documents(
        spark,
        [generate_prose(-2, 200) + " grubwit" * (doc_id < 15) for doc_id in range(200)],
    )
    labels_df = local_table(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(200)], LABELS_SCHEMA
    )
    model = train_from_labels(docs, labels_df)
    assert set(model.weights) == {"grubwit"} and model.score(
        "grubwit"
    ) > 0.5 > model.score(generate_prose(-2, 200))
