"""Test near-duplicate detection against brute force, along with its MinHash, LSH and connected components steps."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from reelforge.llm import jobs
from reelforge.llm.components import connected_components
from reelforge.llm.minhash import (
    SimilarityConfig,
    hash_bands,
    build_permutations,
    hash_shingles,
    compute_signature,
)
from reelforge.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from reelforge.llm.set_join import TILE_SHINGLES
from reelforge.runtime import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    reference_connected_components,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows, session_settings


def brute_force_clusters(texts: list) -> list[tuple]:
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]
    labels = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), labels[i], labels[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_clusters_match_brute_force_near_similarity_threshold(spark, either_plan):
    rng = random.Random(1)
    words = generate_prose(1, 400).split()
    variants = [
        apply_random_edits(generate_prose(2, 120), rng.randint(1, 4), rng)
        for _ in range(60)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    boilerplate = [
        f"{generate_prose(3, 60)} {generate_prose(100 + seed, rng.randint(5, 40))}"
        for seed in range(60)
    ]
    boundary_cases = [
        "a b c d e f g",
        "A b\tc  d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "Ä b",
        "ä b",
        "x Y",
        "X y",
    ]
    texts = [
        *variants,
        *chain,
        *boilerplate,
        *boundary_cases,
        *[generate_prose(4, 50)] * 70,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    with session_settings(spark, {TILE_SHINGLES.key: 1500}):
        assert_rows(
            group_near_duplicates(make_documents(spark, texts)),
            brute_force_clusters(texts),
        )


def test_job_matches_reference_sql(spark, sample_dir):
    sql = jobs.get_reference_queries()["find_near_duplicates"]
    assert_matches_sql(jobs.find_near_duplicates(spark, sample_dir), sql, sample_dir)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark, either_plan):
    first, second, third = (generate_prose(seed, 80) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (6, first + " more"),
        (5, second),
        (None, third),
        (None, third),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, [*rows, (7, None), (8, None), (9, "")])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(5, first), (5, second), (None, third), (7, None), (8, None), (9, "")],
    )


def test_signature_is_minimum_under_each_circular_shift():
    config = SimilarityConfig(universe_bits=10)
    initial_perm, circulant_perm = build_permutations(config)
    second_perm = circulant_perm[-len(initial_perm) :]
    shingles = hash_shingles(generate_prose(1, 3000).encode(), 5)
    assert sorted(initial_perm) == sorted(second_perm) == list(range(1024))
    for subset in (shingles[:20], shingles):
        elements = initial_perm[(subset >> 32) % 1024]
        shifts = range(1, config.bands * config.band_rows + 1)
        minima = [
            min(zip(np.roll(second_perm, shift)[elements], subset, strict=True))
            for shift in shifts
        ]
        assert list(compute_signature(subset, initial_perm, circulant_perm)) == [
            shingle for _, shingle in minima
        ]


def test_texts_larger_than_hash_universe_share_bands_only_if_similar():
    permutations = build_permutations(SimilarityConfig(universe_bits=10))
    rng = np.random.default_rng(0)

    def compute_band_hashes(shingles: np.ndarray) -> set[int]:
        return set(hash_bands(compute_signature(np.sort(shingles), *permutations), 4))

    unrelated = rng.integers(-(2**63), 2**63, (30, 8000))
    assert (
        len(set().union(*map(compute_band_hashes, unrelated)))
        == 30 * SimilarityConfig().bands
    )
    assert all(
        compute_band_hashes(union[:7000]) & compute_band_hashes(union[1000:])
        for union in unrelated
    )


def test_signatures_estimate_jaccard_and_lsh_false_negatives_are_rare():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    permutations = build_permutations(config)
    matches = []
    for _ in range(300):
        union = rng.integers(-(2**63), 2**63, 80)
        matches.append(
            compute_signature(union[:70], *permutations)
            == compute_signature(union[10:], *permutations)
        )
    assert np.mean(matches) == pytest.approx(0.75, abs=0.01)
    assert np.reshape(matches, (300, 4, -1)).all(axis=1).mean() == pytest.approx(
        0.75**4, abs=0.02
    )
    assert (1 - 0.75**4) ** config.bands <= config.max_miss


def test_connected_components_handles_chains_hubs_and_degenerate_edges(
    spark, either_plan
):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, leaf) for leaf in range(1001, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(200)
    ]
    edges_df = local_table(
        spark, [*edges, *edges[:9], (7, None), (5000, 5000)], "a long, b long"
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for node, component in sorted(connected_components(edges_df).collect()):
        actual[component].append(node)
    for node, label in sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    ):
        expected[label].append(node)
    assert sorted(actual.values()) == sorted(expected.values())
