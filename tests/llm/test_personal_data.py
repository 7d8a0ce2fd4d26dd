"""Tests for PII detection against reference regexes and hand-computed disclosure scores. All PII is synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

from reelforge.llm import jobs
from reelforge.llm.personal_data import (
    find_personal_data,
    find_revealing_terms,
    sanitise,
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

DISCLOSURE_SCHEMA = "term string, disclosure double"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_expected_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = re.findall("[0-9]", value)
        luhn_sum = sum(
            int(c)
            for i, digit in enumerate(reversed(digits))
            for c in str(int(digit) * (1 + i % 2))
        )
        return {
            "email": lambda: True,
            "ip": lambda: max(map(int, value.split("."))) <= 255,
            "card": lambda: 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": lambda: 9 <= len(digits) <= 15,
        }[kind]()

    return [
        (kind, *match.span())
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, match[0])
    ]


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "_",
        " ",
        "-",
        "+",
        "1",
        "25",
        "0256",
        "(",
        ")",
        "😀",
        "٣",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        "000000001.2.3.4.5.6.7.8",
    ]
    actual = spans_by_id(
        find_personal_data(
            make_documents(spark, texts), local_table(spark, [], DISCLOSURE_SCHEMA)
        )
    )
    assert actual == {
        doc_id: find_expected_pii_spans(text) for doc_id, text in enumerate(texts)
    }
    assert {kind for spans in actual.values() for kind, _, _ in spans} == set(PATTERNS)


def test_scan_job_reports_counts_and_span_digest(spark, sample_dir):
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        spans = find_expected_pii_spans(doc["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                *[sum(span[0] == kind for span in spans) for kind in PATTERNS],
                digest,
            )
        )
    assert_rows(jobs.scan_personal_data(spark, sample_dir).drop("spans"), expected)


def test_terms_associated_with_one_entity_are_flagged_in_all_documents(
    spark, either_plan
):
    signed_notes = [
        f"note{i} from Quillon of Vexby, qv@mail.test, about the plan" for i in range(9)
    ]
    duplicates = ["Gatehouse wrote to 10.0.0.1"] * 20
    other_texts = [
        "😀 VEXBY is a town",
        "Someone wrote " + " ".join(f"note{i}" for i in range(9)),
    ]
    texts = [*signed_notes, *duplicates, *other_texts, *EDGE_CASE_TEXTS]
    texts += [
        generate_prose(seed, 20) + " from about plan of the"
        for seed in range(100 - len(texts))
    ]
    docs = make_documents(spark, texts)
    revealing_terms_df = find_revealing_terms(docs)

    vexby_disclosure = math.log(8 / 9 / 0.09) / -math.log(0.09)
    assert_rows(revealing_terms_df, [("quillon", 1.0), ("vexby", vexby_disclosure)])
    actual = spans_by_id(find_personal_data(docs, revealing_terms_df))
    assert actual[0] == [("email", 29, 41), ("term", 11, 18), ("term", 22, 27)]
    assert actual[9] == [("ip", 19, 27)]
    assert actual[29] == [("term", 2, 7)]
    assert len(actual) == 100 and not any(actual[doc_id] for doc_id in range(30, 100))


def test_terms_are_generalised_or_removed(spark, either_plan):
    terms = [
        ("quillon", 1.0),
        ("vexby", 1.0),
        ("harpist", 0.96),
        ("1987", 0.97),
        ("mill", 0.96),
        ("example", 1.0),
    ]
    taxonomy_df = local_table(
        spark, [("Vexby", "a town"), ("mill", "Vexby")], "term string, broader string"
    )
    text = "Quillon, harpist, born 1987 at the mill in Vexby: q@example.org, +1 555 010 9999"
    docs = with_clashing_columns(
        make_documents(spark, [(1, text), (1, text), (None, None), (2, "clean")])
    )
    sanitised_df = sanitise(
        docs, local_table(spark, terms, DISCLOSURE_SCHEMA), taxonomy_df
    )
    expected_text = ", [TERM], born [NUMBER] at the [TERM] in a town: [EMAIL], [PHONE]"
    assert sanitised_df.columns == docs.columns
    assert_rows(
        sanitised_df.select("doc_id", "text", "n_chars"),
        [
            *[(1, expected_text, len(expected_text))] * 2,
            (None, None, None),
            (2, "clean", 5),
        ],
    )


def test_no_revealing_terms_for_empty_corpus_or_entity_in_every_row(spark):
    assert find_revealing_terms(
        make_documents(spark, [f"word{i} near a@b.test" for i in range(5)])
    ).isEmpty()
    empty_df = make_documents(spark, [])
    assert find_personal_data(empty_df, find_revealing_terms(empty_df)).isEmpty()


def test_revealing_terms_are_found_at_any_distance_from_entity(spark, either_plan):
    footer = generate_prose(-2, 60)
    letters = [f"Quillon of Vexby note{i} {footer} quillon@mail.test" for i in range(9)]
    member_listing = f"Gatehouse {footer} " + " ".join(
        f"member{i}@mail.test" for i in range(2000)
    )
    other_texts = ["Vexby " + " ".join(f"note{i}" for i in range(9)), member_listing]
    docs = make_documents(
        spark, [*letters, *other_texts, *[f"{footer} of {i}" for i in range(89)]]
    )
    vexby_disclosure = math.log(8 / 9 / 0.09) / -math.log(0.09)
    assert_rows(
        find_revealing_terms(docs), [("quillon", 1.0), ("vexby", vexby_disclosure)]
    )


def test_disclosure_matches_brute_force_over_all_term_entity_pairs(spark):
    rng, rows = random.Random(2), []
    for i in range(150):
        people = rng.sample(range(60), rng.choice([0, 1, 1, 1, 2, 3, 25]))
        names = {
            f"name{person}"
            for person in [*people, rng.randrange(60)]
            if rng.random() < 0.7
        }
        rows += [
            (
                sorted(names | {f"once{i}"}),
                [f"p{person}@mail.test" for person in people],
            )
        ] * (1 + i % 2)
    expected = []
    for term in {term for terms, _ in rows for term in terms}:
        term_rows, max_disclosure = [row for row in rows if term in row[0]], 0
        for entity in {entity for _, entities in term_rows for entity in entities}:
            pair_rows, entity_prob = [
                row for row in term_rows if entity in row[1]
            ], sum(entity in row[1] for row in rows) / len(rows)
            if any(row != pair_rows[0] for row in pair_rows):
                max_disclosure = max(
                    max_disclosure,
                    math.log((len(pair_rows) - 1) / (len(term_rows) - 1) / entity_prob)
                    / -math.log(entity_prob),
                )
        expected += [(term, max_disclosure)] * (max_disclosure >= 0.93)
    docs = make_documents(
        spark, [" ".join(terms + entities) for terms, entities in rows]
    )
    assert 10 < len(expected) < 55
    assert_rows(
        find_revealing_terms(docs, threshold=0.93, min_contexts=2, reach=100), expected
    )


def test_large_directory_is_checked_only_for_candidate_pairs_from_personal_pages(spark):
    entries = [f"Surname{i} p{i}@mail.test" for i in range(20_000)]
    pages = [f"The hobby{i} page of {entry}" for i, entry in enumerate(entries)]
    docs = make_documents(spark, [*pages, *["Directory: " + ", ".join(entries)] * 2])
    assert_rows(
        find_revealing_terms(docs), [(f"surname{i}", 1.0) for i in range(20_000)]
    )
