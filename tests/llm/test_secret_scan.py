"""Tests for secret scanning with fixed regexes and learned formats on unseen tokens. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from reelforge.llm import jobs
from reelforge.llm.format_grammar import infer_format
from reelforge.llm.secret_scan import (
    CREDENTIALS_SCHEMA,
    find_secrets,
    learn_secret_formats,
    generate_synthetic_credentials,
    redact_secrets,
)
from reelforge.runtime import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    spans_by_id,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows

# Secret kind -> (regex, capture group to length-check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_expected_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_internal_tokens(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        rng.choice(["zq_dev_", "zq_ops_"]) + "".join(rng.choices("GHJKMN2345", k=24))
        for _ in range(count)
    ]


def test_fixed_patterns_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "ToKen",
        "to\u212aen",
        "api_key",
        "passwd",
        "=",
        ":",
        " ",
        "'",
        "abc",
        "😀",
        "AKIA",
        "Z9Z9Z9Z9",
        "0123456789ab",
    ]
    texts = [
        "".join(rng.choices(fragments, k=30)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    docs = make_documents(spark, texts)
    actual = spans_by_id(
        find_secrets(
            docs, learn_secret_formats(docs, local_table(spark, [], CREDENTIALS_SCHEMA))
        )
    )
    assert actual == {
        doc_id: find_expected_secret_spans(text) for doc_id, text in enumerate(texts)
    }
    assert {kind for spans in actual.values() for kind, _, _ in spans} == set(PATTERNS)


def test_scan_job_reports_pattern_matches_without_flagging_prose(spark, sample_dir):
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        spans = find_expected_secret_spans(doc["text"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    assert_rows(jobs.scan_secrets(spark, sample_dir), expected)


def test_state_merging_infers_compact_automaton_that_generalises():
    automaton = infer_format(generate_internal_tokens(1, 400))
    assert len(automaton.states) <= 14
    assert all(
        sum(2**-cost for _, cost in state.values()) == pytest.approx(1)
        for state in automaton.states
    )
    entropy = 1 + 24 * math.log2(10)
    assert all(
        entropy < automaton.bits(token) < entropy + 9
        for token in generate_internal_tokens(2, 100)
    )
    assert automaton.bits("zq_dps_" + "G" * 24) == math.inf
    assert (
        automaton.bits("zq_dev_" + "G" * 24)
        < automaton.bits("zq_dev_" + "G" * 23 + "Z")
        < math.inf
    )
    assert automaton.bits("zq_dev_GGG") > entropy - 21 * math.log2(10) + 32


def test_learned_formats_detect_unseen_tokens_and_ignore_lookalikes(spark):
    labelled_df = local_table(
        spark,
        [("house", token) for token in generate_internal_tokens(1, 200)]
        + [(None, None)],
        CREDENTIALS_SCHEMA,
    )
    secrets = generate_internal_tokens(2, 20) + [
        row.value for row in generate_synthetic_credentials(spark, 20, seed=9).collect()
    ]
    noise = "".join(random.Random(3).choices(string.ascii_letters, k=40))
    non_secrets = [
        "internationalisation",
        "AbstractWidgetFactoryBuilderTest",
        "usr/local/share/doc",
        "4111111111111111",
        noise,
    ]
    texts = [
        f"é see http://a.test/{token}. Then {generate_prose(seed, 200)}"
        for seed, token in enumerate(secrets + non_secrets)
    ]
    docs = make_documents(spark, texts)
    spans = spans_by_id(
        find_secrets(
            docs,
            learn_secret_formats(
                docs, labelled_df.union(generate_synthetic_credentials(spark))
            ),
        )
    )
    detected_tokens = [
        [texts[doc_id][start:end] for _, start, end in spans[doc_id]]
        for doc_id in range(len(texts))
    ]
    assert detected_tokens == [[token] for token in secrets] + [[]] * len(non_secrets)


def test_redacts_formats_learned_from_corpus_assignments(spark):
    *assigned_tokens, standalone_token = generate_internal_tokens(1, 61)
    texts = [
        f'{generate_prose(seed, 300)} token = "{token}"'
        for seed, token in enumerate(assigned_tokens)
    ]
    uppercase_texts = [
        generate_prose(seed, 300).upper() + " 2024 1999 3456" for seed in range(30)
    ]
    docs = make_documents(
        spark,
        [
            f"use {standalone_token} now",
            f"secret: {'ab12' * 8} ok",
            None,
            "plain",
            *texts,
            *uppercase_texts,
        ],
    )
    redacted_df = (
        redact_secrets(docs, learn_secret_formats(docs))
        .filter("doc_id < 4")
        .select("text", "n_chars")
    )
    assert_rows(
        redacted_df,
        [("use [REDACTED] now", 18), ("[REDACTED] ok", 13), (None, None), ("plain", 5)],
    )


def generate_session_tokens(seed: int, count: int, length: int) -> list[str]:
    """Generate synthetic JWT-like tokens."""
    rng = random.Random(seed)
    alphabet = string.ascii_letters + string.digits + "_-"
    bodies = ["".join(rng.choices(alphabet, k=length - 25)) for _ in range(count)]
    return [f"eyJhbGciOiJIUzI1NiJ9.eyJ{body[43:]}.{body[:43]}" for body in bodies]


def test_long_tokens_are_learned_among_many_short_tokens_and_fully_redacted(spark):
    assigned_tokens = [
        *generate_session_tokens(1, 60, 600),
        *generate_internal_tokens(1, 2000),
        "G" * 100_000,
    ]
    standalone_tokens = [
        *generate_session_tokens(2, 20, 600),
        *generate_session_tokens(3, 5, 5000),
        *generate_internal_tokens(2, 5),
    ]
    texts = [
        f'{generate_prose(seed, 200)} token = "{token}"'
        for seed, token in enumerate(assigned_tokens)
    ]
    uppercase_texts = [
        generate_prose(seed, 300).upper() + " 2024 1999 3456" for seed in range(300)
    ]
    docs = make_documents(
        spark,
        [
            *[f"Bearer {token} sent" for token in standalone_tokens],
            *texts,
            *uppercase_texts,
        ],
    )
    redacted_df = redact_secrets(docs, learn_secret_formats(docs)).filter(
        f"doc_id < {len(standalone_tokens)}"
    )
    assert_rows(
        redacted_df.select("text"),
        [("Bearer [REDACTED] sent",)] * len(standalone_tokens),
    )


def test_learns_credentials_longer_than_max_characters(spark):
    labelled_df = local_table(
        spark,
        [("session", token) for token in generate_session_tokens(1, 3, 5000)],
        CREDENTIALS_SCHEMA,
    )
    docs = make_documents(
        spark, [*generate_session_tokens(2, 1, 5000), generate_prose(1, 20_000)]
    )
    actual = spans_by_id(
        find_secrets(docs, learn_secret_formats(docs, labelled_df, max_characters=1000))
    )
    assert actual == {0: [("format", 0, 5000)], 1: []}


def keys(shape: str, seed: int, count: int) -> list[str]:
    """Generate synthetic keys by replacing each ``#`` in ``shape`` with a random letter or digit."""
    rng = random.Random(seed)
    alphabet = string.ascii_letters + string.digits
    return [re.sub("#", lambda _: rng.choice(alphabet), shape) for _ in range(count)]


@pytest.mark.parametrize(
    ("shape", "n_labelled"),
    [
        ("vk_" + "#" * 12, 400),
        ("acct:########:################", 400),
        ("###8Q~" + "#" * 30, 400),
        ("vk_live_" + "#" * 24, 20),
        ("vk_live_" + "#" * 24, 10),
    ],
)
def test_learns_formats_with_short_keys_punctuation_or_few_labels(
    spark, sample_dir, shape, n_labelled
):
    texts = [row["text"] for row in read_table_rows(sample_dir, "documents")]
    labelled_df = local_table(
        spark, [("own", key) for key in keys(shape, 1, n_labelled)], CREDENTIALS_SCHEMA
    )
    model = learn_secret_formats(make_documents(spark, texts), labelled_df)
    is_detected = [
        model.spans(f"Try {key}, or not.") == [("format", 4, 4 + len(shape))]
        for key in keys(shape, 2, 200)
    ]
    assert sum(is_detected) >= 180
    assert not any(model.spans(generate_prose(seed, 500)) for seed in range(20))


def test_pruning_preserves_matches_and_margin_is_log_likelihood_ratio(
    spark, monkeypatch
):
    rng = random.Random(5)
    corpus = generate_prose(1, 3000)
    labelled_keys = [
        (shape, key)
        for shape in ("vk_######", "a:##~##", "#" * 20)
        for key in keys(shape, 1, 50)
    ]
    model = learn_secret_formats(
        make_documents(spark, [corpus]),
        local_table(spark, labelled_keys, CREDENTIALS_SCHEMA),
    )
    fragments = [
        *keys("vk_######", 2, 5),
        *keys("a:##~##", 2, 5),
        *keys("#####", 3, 9),
        *" /.=é",
        " the ",
        " bado ",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(500)]
    spans_with_pruning = list(map(model.spans, texts))
    monkeypatch.setattr(model, "possible_ends", lambda symbols: b"\1" * len(symbols))
    assert spans_with_pruning == list(map(model.spans, texts)) and 0 < sum(
        map(bool, spans_with_pruning)
    ) < len(texts)

    bigram_counts, unigram_counts, (token,) = (
        Counter(pairwise(f" {corpus} ")),
        Counter(f" {corpus}"),
        keys("vk_######", 4, 1),
    )
    text_likelihood = math.prod(
        (bigram_counts[bigram] + 1) / (unigram_counts[bigram[0]] + 128)
        for bigram in pairwise(f" {token} ")
    )
    format_likelihood = max(
        2 ** -automaton.bits(token) for automaton in model.formats.values()
    )
    assert model.margin(token, model.formats.values()) == pytest.approx(
        math.log2(format_likelihood / text_likelihood)
    )


def test_handles_empty_input_clashing_columns_and_duplicate_rows(spark):
    empty_df = make_documents(spark, [])
    model = learn_secret_formats(empty_df)
    assert find_secrets(empty_df, model).isEmpty()
    result_df = find_secrets(
        with_clashing_columns(make_documents(spark, [(None, "token=abcdef")] * 2)),
        model,
    )
    assert_rows(
        result_df.selectExpr("doc_id", "inline(spans)"), [(None, "assign", 0, 12)] * 2
    )
