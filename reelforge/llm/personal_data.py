"""Detect and redact PII and the terms that reveal it (based on Sánchez and Batet's C-sanitisation, 2016).

The protected entities are the email addresses, IP addresses, card numbers and phone numbers in a corpus.
Masking them is not enough when a rare term, such as a surname, co-occurs with only one of them. A term's
*disclosure* is the fraction of an entity's information content that it carries: their pointwise mutual
information divided by ``-log p(entity)``. It is 0 for an unrelated term and 1 for a term that identifies the entity.

A single co-occurrence is insufficient evidence, so P(entity | term) uses a leave-one-out estimate. To reach the
threshold, an entity must appear in most of the term's rows, and therefore in at least one of those with the fewest
entities. Only those rows generate candidate pairs. Rows with thousands of entities, such as contact directories,
are only probed for existing candidates.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate
from zlib import crc32

import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelforge.llm.batches import make_batched_udf
from reelforge.llm.corpus import or_empty, pack_documents, unpack_documents
from reelforge.llm.spans import SPANS_SCHEMA, Span, replace_spans
from reelforge.operators.core.joins import (
    lookup_join,
    apply_bloom_filter,
    sparse_left_join,
)
from reelforge.runtime import materialize

# The lookbehinds do not change the matches. They avoid retrying at every offset in a long run of letters or digits.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
ENTITY_KINDS = tuple(_PATTERNS)
TERM_KIND = "term"

_TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_ENTITIES_AND_TERMS_SCHEMA = "array<struct<entities: array<string>, terms: array<struct<term: string, context: long>>>>"


def find_revealing_terms(
    docs: DataFrame, threshold: float = 0.95, min_contexts: int = 3, reach: int = 20
) -> DataFrame:
    """Return each lowercased ``term`` and its ``disclosure``, where that is at least ``threshold`` for some entity.

    Probabilities are fractions of the rows in ``docs``. A term co-occurs with an entity in every row that contains
    both, regardless of distance. They must co-occur in at least two distinct texts, and the term must appear with
    entities in multiple distinct contexts: two if it occurs nowhere else, otherwise ``min_contexts``. This prevents
    false positives from chance or duplicate texts. A context consists of the terms within ``reach`` of the term's
    first occurrence and of the row's entities. An entity present in every row carries no information to disclose.
    """
    entities_and_terms = F.inline(
        make_batched_udf(
            lambda: lambda text: _extract_entities_and_terms(text, reach),
            _ENTITIES_AND_TERMS_SCHEMA,
        )(or_empty("text"))
    )
    distinct_texts = materialize(
        docs.select(F.xxhash64("text").alias("digest"), entities_and_terms)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.first("entities").alias("entities"),
            F.first("terms").alias("terms"),
        )
    )
    occurrences = distinct_texts.select(
        "digest", "copies", F.size("entities").alias("crowd"), F.inline("terms")
    )
    n_rows = docs.count()
    terms = _find_candidate_terms(
        docs, occurrences, least_share=(2 / max(n_rows, 2)) ** (1 - threshold)
    )
    occurrences = materialize(
        lookup_join(
            apply_bloom_filter(occurrences, terms, "term"),
            terms,
            "term",
            counts="n_texts",
        )
    )
    agg_exprs = F.bit_xor("digest").alias("holders"), F.count_distinct("context").alias(
        "n_contexts"
    )
    terms = occurrences.groupBy("term", "n_term").agg(*agg_exprs)
    terms = materialize(terms.withColumn("usage", F.xxhash64("holders", "n_term")))

    # Terms that occur in exactly the same texts have the same disclosure, so score one representative per group.
    representatives = lookup_join(
        occurrences, terms.groupBy("usage").agg(F.min("term").alias("term")), "term"
    )
    cooccurrences = _count_cooccurrences(
        materialize(representatives.drop("term", "context")),
        materialize(_extract_entity_mentions(distinct_texts)),
    )
    conditional_surprisal = F.log(
        (F.greatest("n_term", "n_both") - 1) / (F.col("n_both") - 1)
    )
    disclosure = 1 - F.try_divide(
        conditional_surprisal, F.log(n_rows / F.col("n_entity"))
    )
    max_disclosures = cooccurrences.groupBy("usage").agg(
        F.max(disclosure).alias("disclosure")
    )
    supported_terms = lookup_join(terms, max_disclosures, "usage").filter(
        f"disclosure = 1 OR n_contexts >= {min_contexts}"
    )
    return materialize(
        supported_terms.filter(F.col("disclosure") >= threshold).select(
            "term", "disclosure"
        )
    )


def find_personal_data(docs: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (ordered by kind, then start) for each row.

    The kinds are ``email``, ``ip`` (octets up to 255), ``card`` (13 to 19 digits that pass the Luhn check),
    ``phone`` (a plus sign and 9 to 15 digits), and ``term`` for any of ``revealing_terms`` outside those spans,
    whether or not the associated entity is in the same text. A null or empty text has no spans.
    """

    def find_spans(text: str, terms: list[tuple] | None) -> list[Span]:
        return [span for span, _ in _build_redaction_edits(text, terms)]

    docs_with_terms = _with_revealing_terms(
        docs.select("doc_id", "text"),
        revealing_terms.select("term", F.lit("").alias("substitute")),
    )
    return docs_with_terms.select(
        "doc.doc_id",
        make_batched_udf(lambda: find_spans, SPANS_SCHEMA)(
            or_empty("doc.text"), "terms"
        ).alias("spans"),
    )


def sanitise(
    docs: DataFrame,
    revealing_terms: DataFrame,
    taxonomy: DataFrame | None = None,
    removal_threshold: float = 1.0,
) -> DataFrame:
    """Redact the spans detected by ``find_personal_data``. Texts without spans, including nulls, are unchanged.

    An entity is replaced with a placeholder for its kind, such as ``[EMAIL]``. A term is generalised to its
    ``broader`` term in ``taxonomy``, unless that term is also revealing. Without a usable broader term, it is
    removed if its disclosure is at least ``removal_threshold``, and otherwise replaced with ``[NUMBER]`` or ``[TERM]``.
    """
    placeholder = F.when(F.col("term").rlike(r"^\d+$"), "[NUMBER]").otherwise("[TERM]")
    substitute = F.when(F.col("disclosure") >= removal_threshold, "").otherwise(
        placeholder
    )
    if taxonomy is not None:
        generalisations = taxonomy.select(
            F.lower("term").alias("narrow"), "broader", F.lower("broader").alias("term")
        )
        safe_generalisations = lookup_join(
            generalisations, revealing_terms, "term", "left_anti"
        )
        broader_terms = safe_generalisations.groupBy(F.col("narrow").alias("term")).agg(
            F.min("broader").alias("broader")
        )
        revealing_terms = revealing_terms.select("term", "disclosure").join(
            broader_terms, "term", "left"
        )
        substitute = F.coalesce("broader", substitute)
    docs_with_terms = _with_revealing_terms(
        docs, revealing_terms.select("term", substitute.alias("substitute"))
    )
    redact_udf = make_batched_udf(
        lambda: lambda text, terms: replace_spans(
            text, _build_redaction_edits(text, terms)
        ),
        "string",
    )
    return unpack_documents(
        docs_with_terms,
        F.coalesce(redact_udf(or_empty("doc.text"), "terms"), "doc.text"),
    )


def _explode_terms() -> Column:
    return F.explode(
        F.array_distinct(
            F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN.pattern), 0)
        )
    ).alias("term")


def _find_candidate_terms(
    docs: DataFrame, occurrences: DataFrame, least_share: float
) -> DataFrame:
    """Find terms that could disclose an entity, with document frequency (``n_term``) and minimum support (``needed``)."""
    agg_exprs = F.sum("copies").alias("n_beside"), F.count("*").alias("n_texts")
    recurring_terms = occurrences.groupBy("term").agg(
        *agg_exprs, (F.min("context") < F.max("context")).alias("recurs")
    )
    recurring_terms = materialize(recurring_terms.filter("recurs").drop("recurs"))
    doc_frequencies = (
        apply_bloom_filter(docs.select(_explode_terms()), recurring_terms, "term")
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    min_support = F.ceil(1 + (F.col("n_term") - 1) * least_share - 1e-9)
    term_stats = recurring_terms.join(doc_frequencies.hint("merge"), "term").withColumn(
        "needed", min_support
    )
    return materialize(term_stats.filter("n_beside >= needed").drop("n_beside"))


def _count_cooccurrences(occurrences: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the shared rows (``n_both``) of each ``usage`` and entity that co-occur in at least two distinct texts.

    Pairs that cannot reach the minimum support (``needed``) may be pruned.
    """
    entity_count_window = Window.partitionBy("usage").orderBy(F.desc("crowd"))
    cumulative_rows, cumulative_texts = (
        F.sum(name).over(entity_count_window) for name in ("rows", "texts")
    )
    entity_count_limits = (
        occurrences.groupBy("usage", "needed", "crowd")
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("texts"))
        .withColumn(
            "could_suffice",
            (cumulative_rows >= F.col("needed")) & (cumulative_texts > 1),
        )
        .filter("could_suffice")
        .groupBy("usage")
        .agg(F.max("crowd").alias("limit"))
    )
    occurrences = lookup_join(occurrences, entity_count_limits, "usage")
    candidate_pairs = materialize(
        lookup_join(occurrences.filter("crowd <= limit"), mentions, "digest").filter(
            "n_entity >= needed"
        )
    )
    probe_pairs = lookup_join(
        occurrences.filter("crowd > limit"),
        candidate_pairs.select("usage", "entity", "n_entity").distinct(),
        "usage",
    )
    mention_key = F.struct("digest", "entity").alias("mention")
    verified_pairs = lookup_join(
        probe_pairs.select("*", mention_key),
        mentions.select(mention_key),
        "mention",
        costly=True,
    )
    return (
        candidate_pairs.unionByName(verified_pairs.drop("mention"))
        .groupBy("usage", "entity", "n_term", "n_entity")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("texts"))
        .filter("texts > 1")
    )


def _extract_entity_mentions(distinct_texts: DataFrame) -> DataFrame:
    """Return one row per text ``digest`` and ``entity``, with the entity's document frequency (``n_entity``).

    Entities that occur in exactly the same texts are revealed by the same terms, so only one representative is kept.
    A text with thousands of entities found nowhere else then costs no more than a text with one.
    """
    mentions = distinct_texts.select(
        "digest", "copies", F.explode("entities").alias("entity")
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), F.bit_xor("digest").alias("holders")
    )
    representatives = entity_stats.groupBy("holders", "n_entity").agg(
        F.min("entity").alias("entity")
    )
    return lookup_join(mentions, representatives, "entity").select(
        "digest", F.xxhash64("entity").alias("entity"), "n_entity"
    )


def _with_revealing_terms(docs: DataFrame, substitutes: DataFrame) -> DataFrame:
    """Pack each row into ``doc`` and add a ``terms`` map from its revealing terms to their substitutes.

    Uses a join because the term table grows with the corpus.
    """
    substitutes = materialize(
        substitutes.dropna()
        .groupBy("term")
        .agg(F.min("substitute").alias("substitute"))
    )
    occurrences = docs.select(F.xxhash64("text").alias("digest"), "text").select(
        "digest", _explode_terms()
    )
    matched_terms = lookup_join(
        apply_bloom_filter(occurrences, substitutes, "term").distinct(),
        substitutes,
        "term",
        costly=True,
    )
    terms_by_digest = matched_terms.groupBy("digest").agg(
        F.map_from_entries(F.collect_set(F.struct("term", "substitute"))).alias("terms")
    )
    return sparse_left_join(
        pack_documents(docs, digest=F.xxhash64("text")), terms_by_digest, "digest"
    )


def _is_valid_entity(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "card":
        doubled_digit_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return (
            13 <= len(digits) <= 19
            and (sum(digits[::-2]) + doubled_digit_sum) % 10 == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def _find_entities(text: str) -> list[Span]:
    if not any(character in text for character in "@0123456789"):
        return []
    matches = (
        (kind, match)
        for kind, pattern in _PATTERNS.items()
        for match in pattern.finditer(text)
    )
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if _is_valid_entity(kind, match[0])
    ]


def _find_non_entity_terms(text: str, entities: list[Span]) -> list[regex.Match]:
    """Return the term matches that do not overlap any entity span."""
    entity_mask = bytearray(len(text))
    for _, start, end in entities:
        entity_mask[start:end] = b"\1" * (end - start)
    return [
        match
        for match in _TERM_PATTERN.finditer(text)
        if entity_mask.find(1, *match.span()) < 0
    ]


def _extract_entities_and_terms(
    text: str, reach: int
) -> list[tuple[list[str], list[tuple[str, int | None]]]]:
    """Extract a text's distinct entities and terms, or return an empty list if it has no entities.

    Entities are normalised for case and spacing. Each term is paired with a hash of its context,
    or None if it occurs only inside an entity.
    """
    entities = _find_entities(text)
    if not entities:
        return []
    matches = _find_non_entity_terms(text, entities)
    terms = [match[0].lower() for match in matches]
    hash_prefix_sums = [0, *accumulate(crc32(term.encode()) for term in terms)]

    def hash_context(position: int) -> int:
        return (
            hash_prefix_sums[min(position + reach, len(terms))]
            - hash_prefix_sums[max(position - reach, 0)]
        )

    entity_keys, entity_contexts = set(), set()
    for kind, start, end in entities:
        value = (
            text[start:end].lower()
            if kind in ("email", "ip")
            else "".join(filter(str.isdigit, text[start:end]))
        )
        entity_keys.add(f"{kind}:{value}")
        entity_contexts.add(
            hash_context(bisect_left(matches, start, key=lambda match: match.start()))
        )
    entity_context_hash = sum(entity_contexts)
    term_contexts = dict.fromkeys(map(str.lower, _TERM_PATTERN.findall(text)))
    for position, term in enumerate(terms):
        if term_contexts[term] is None:
            term_contexts[term] = entity_context_hash + hash_context(position)
    return [(sorted(entity_keys), list(term_contexts.items()))]


def _build_redaction_edits(
    text: str, terms: list[tuple[str, str]] | None
) -> list[tuple[Span, str]]:
    entities = _find_entities(text)
    substitutes = dict(terms or [])
    edits = [(span, f"[{span.kind.upper()}]") for span in entities]
    for match in _find_non_entity_terms(text, entities) if substitutes else []:
        if match[0].lower() in substitutes:
            edits.append(
                (Span(TERM_KIND, *match.span()), substitutes[match[0].lower()])
            )
    return edits
