"""Tests for SimHash grouping against an all-pairs comparison. All texts and fingerprints are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from reelforge.errors import JobError
from reelforge.llm import jobs
from reelforge.llm.golay import with_nearby_codewords
from reelforge.llm.simhash import (
    link_similar_fingerprints,
    drop_by_simhash,
    group_by_simhash,
)
from reelforge.runtime import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    reference_connected_components,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows


def compute_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_hamming_pairs(fingerprints, max_distance: int = 2) -> set[tuple]:
    return {
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    }


def collect_edges(spark, fingerprints, **kwargs) -> set[tuple]:
    edges_df = link_similar_fingerprints(
        local_table(spark, zip(set(fingerprints)), "fingerprint long"), **kwargs
    )
    return {tuple(sorted(edge)) for edge in edges_df.collect()}


def test_each_word_decodes_to_one_codeword_probed_by_all_its_neighbours(spark):
    centres = random.Random(1).sample(range(1 << 23), 150)
    words = {
        word ^ mask
        for word in centres
        for mask in [0, *(1 << bit for bit in range(23))]
    }
    decoded = with_nearby_codewords(
        local_table(spark, zip(words), "word long"), "word"
    ).toPandas()
    probed_codewords = decoded.groupby("word").codeword.agg(set)
    nearest_codewords = decoded[decoded.is_home].set_index("word").codeword
    assert sorted(nearest_codewords.index) == sorted(words) and set(
        probed_codewords.map(len)
    ) == {1, 6}
    assert all(
        nearest_codewords[word] in probed_codewords[word ^ 1 << bit]
        for word in centres
        for bit in range(23)
    )


def test_links_all_pairs_within_hamming_distance_two_but_not_three(spark):
    rng = random.Random(2)
    expected = set()
    fingerprints = []
    for bits in [
        *combinations(range(64), 1),
        *combinations(range(64), 2),
        *[rng.sample(range(64), 3)] * 300,
    ]:
        base = rng.getrandbits(64)
        pair = sorted(map(signed, (base, base ^ sum(1 << bit for bit in bits))))
        fingerprints += pair
        expected |= {tuple(pair)} if len(bits) < 3 else set()
    assert collect_edges(spark, fingerprints) == expected


@pytest.mark.parametrize("limit", [1, 2])
def test_skewed_buckets_preserve_connected_components(spark, limit):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    bit_flips = [rng.sample(range(44, 64), rng.randint(3, 6)) for _ in range(900)]
    fingerprints = {
        signed(centre ^ sum(1 << bit for bit in bits)) for bits in bit_flips
    }
    actual = collect_edges(spark, fingerprints, max_distance=limit)
    expected = find_hamming_pairs(fingerprints, limit)
    assert actual <= expected
    assert reference_connected_components(
        fingerprints, actual
    ) == reference_connected_components(fingerprints, expected)
    assert (
        1
        < len(set(reference_connected_components(fingerprints, actual).values()))
        < len(fingerprints)
    )


def test_sample_corpus_groups_match_all_pairs_comparison(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: compute_simhash(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(jobs.group_by_simhash(spark, sample_dir), expected)
    assert_rows(
        jobs.drop_by_simhash(spark, sample_dir).select("doc_id"),
        zip(set(component_ids.values())),
    )


def test_grouping_handles_edge_case_rows(spark, either_plan):
    long_text = generate_prose(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "a tied vote here",
        long_text,
        f"{long_text} more",
        "É é",
        "é é",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "One\tTwo"), (None, "on its own")]
    group_ids = [0, 0, 0, 3, 4, 5, 6, 7, 3, 9, 10, 11, 11, 13, 14, 3, 9, None]
    expected = [
        (doc_id, signed(compute_simhash(text)), group_id, doc_id == group_id)
        for (doc_id, text), group_id in zip(rows, group_ids, strict=True)
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).selectExpr(
        "*", "1 AS fingerprint", "2 AS component_id"
    )
    assert_rows(group_by_simhash(docs), expected)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    long_text = generate_prose(1, 40_000)
    short_text = generate_prose(2, 30)
    rows = [
        (1, None),
        (2, " "),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text} more"),
        (4, short_text),
        (None, short_text),
        (None, "alone"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = drop_by_simhash(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (*row, "kept")
        for row in [(1, None), (3, long_text), (4, short_text), (None, "alone")]
    ]
    assert_rows(deduplicated_df.select("doc_id", "text", "kept"), expected)
    assert drop_by_simhash(make_documents(spark, [])).isEmpty()


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert group_by_simhash(make_documents(spark, [])).isEmpty()
    with pytest.raises(JobError):
        collect_edges(spark, [1], max_distance=3)
