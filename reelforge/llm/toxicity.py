"""Toxicity scoring by positive-unlabelled (PU) learning from confirmed toxic texts and unlabelled texts.

No negative labels are required. The unlabelled corpus is partitioned into shards of bounded size, each
shard trains a classifier against the same confirmed texts, and the final model averages their weights.

The features are *terms*: the words of a text, and stems that occur in several forms in it. Stems let the model
generalize to inflections absent from the confirmed texts. Each stem has a binary feature independent of text length
and a relative frequency feature, so the model learns how much weight to give a few forms in a long text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import filterfalse
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import make_batched_udf
from reelforge.llm.corpus import hash_sample, or_empty
from reelforge.llm.pu_learning import SparseFeatures, fit_positive_unlabelled, sigmoid
from reelforge.operators.core.joins import lookup_join, apply_bloom_filter
from reelforge.runtime import materialize, repartition_across_cluster, stored_size

_WORD_PATTERN = re.compile(r"\w+")
# Stem length, minimum distinct words sharing a stem for it to be a term, and the unit of its relative frequency.
_STEM_LETTERS, _MIN_FORMS, _SHARE_UNIT = 5, 2, 0.1
# Minimum log-likelihood ratio for a feature. It must also occur in over twice as many confirmed texts as expected.
_MIN_EVIDENCE = 3.0
# A task flushes its partial counts once it has buffered this many terms.
_TERM_BATCH_SIZE = 200_000
_MIN_PRIOR = 1e-6


class ToxicityModel(NamedTuple):
    """Logistic model with an intercept (the log-odds of a text with no known terms) and a weight per term."""

    intercept: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        features = _extract_term_features(text)
        weighted_sum = math.fsum(
            self.weights[term] * features[term]
            for term in self.weights.keys() & features.keys()
        )
        return float(sigmoid(self.intercept + weighted_sum))


def train_from_labels(
    docs: DataFrame, labels: DataFrame, **train_kwargs: int
) -> ToxicityModel:
    """Train with the ``docs`` labelled ``toxic`` = 1 as positives and all ``docs`` as unlabelled examples.

    Labels of 0 only affect the class prior, the fraction of labelled ids that are toxic. Null labels are ignored,
    and an id is toxic if any of its labels is 1. ``train_kwargs`` are passed to ``train_toxicity_model``.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    (prior,) = doc_labels.agg(F.avg("toxic")).first()
    toxic_ids = materialize(doc_labels.filter("toxic = 1").select("doc_id"))
    candidates = apply_bloom_filter(docs.select("doc_id", "text"), toxic_ids, "doc_id")
    confirmed = materialize(lookup_join(candidates, toxic_ids, "doc_id"))
    return train_toxicity_model(confirmed, docs, prior or 0.0, **train_kwargs)


def train_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_confirmed: int = 20_000,
    shard_rows: int = 50_000,
) -> ToxicityModel:
    """Train on two DataFrames of ``doc_id`` and ``text``, where ``prior`` is the toxic fraction of ``unlabelled``.

    At most ``max_confirmed`` distinct confirmed rows are sampled by hash. Every unlabelled row is used, about
    ``shard_rows`` per task. The features are all terms over-represented in the confirmed sample, so the sample
    bounds the vocabulary size. If there are no features, as when an input is empty, every text scores ``prior``.
    """
    prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
    confirmed, unlabelled = (
        df.select("doc_id", or_empty("text").alias("text"))
        for df in (confirmed, unlabelled)
    )
    confirmed, n_unlabelled = (
        _sample_texts(confirmed, max_confirmed),
        unlabelled.count(),
    )
    terms = (
        _select_discriminative_terms(confirmed, unlabelled, n_unlabelled)
        if n_unlabelled
        else []
    )
    if not terms:
        return ToxicityModel(math.log(prior / (1 - prior)), {})

    vocabulary = {term: index for index, term in enumerate(terms)}

    def vectorize(text: str) -> tuple[list[int], list[float]]:
        term_features = _extract_term_features(text)
        known_terms = sorted(vocabulary.keys() & term_features.keys())
        return list(map(vocabulary.get, known_terms)), list(
            map(term_features.get, known_terms)
        )

    def to_sparse_features(table: pa.Table) -> SparseFeatures:
        return SparseFeatures.of(
            *zip(
                *sorted(tuple(row.values()) for row in table["features"].to_pylist()),
                strict=True,
            )
        )

    features = make_batched_udf(
        lambda: vectorize, "struct<columns: array<int>, values: array<double>>"
    )("text")
    positives = to_sparse_features(
        confirmed.select(features.alias("features")).toArrow()
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = fit_positive_unlabelled(
            positives, to_sparse_features(shard), len(vocabulary), prior
        )
        return pa.table({"number": range(len(weights)), "weight": weights})

    shard_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(n_unlabelled / shard_rows))
    )
    shards = repartition_across_cluster(
        unlabelled.select(shard_id.alias("shard"), features.alias("features")), "shard"
    )
    shard_weights = shards.groupBy("shard").applyInArrow(
        fit_shard, "number long, weight double"
    )
    mean_weights = shard_weights.groupBy("number").agg(F.round(F.avg("weight"), 9))
    *weights, intercept = [mean for _, mean in sorted(mean_weights.collect())]
    return ToxicityModel(
        intercept,
        {term: weight for term, weight in zip(terms, weights, strict=True) if weight},
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` based only on each row's full text, without a shuffle. Null or empty texts score lowest."""
    return docs.withColumn(
        "score", make_batched_udf(lambda: model.score, "double")(or_empty("text"))
    )


def _extract_distinct_words(text: str) -> set[str]:
    """Return the distinct lowercase words. Only tokens with punctuation go through the slower regex."""
    words = set(text.lower().split())
    punctuated = list(filterfalse(str.isalnum, words))
    words.difference_update(punctuated)
    words.update(_WORD_PATTERN.findall(" ".join(punctuated)))
    return words


def _extract_term_features(text: str) -> dict[str, float]:
    """Map each word and ``stem-`` to 1, and each ``stem%`` to the square root of its scaled relative frequency."""
    words = _extract_distinct_words(text)
    features = dict.fromkeys(words, 1.0)
    for stem, n_forms in Counter(
        [word[:_STEM_LETTERS] for word in words if len(word) > _STEM_LETTERS]
    ).items():
        if n_forms >= _MIN_FORMS:
            features[f"{stem}-"], features[f"{stem}%"] = 1.0, math.sqrt(
                n_forms / len(words) / _SHARE_UNIT
            )
    return features


def _sample_texts(texts: DataFrame, size: int) -> DataFrame:
    """Return a materialized hash sample. Only digests are sorted, to avoid moving all texts into a single task."""
    keyed = texts.select(F.xxhash64("doc_id", "text").alias("digest"), "text")
    sampled = keyed.join(
        F.broadcast(hash_sample(keyed.select("digest"), size, "digest")),
        "digest",
        "left_semi",
    )
    return materialize(
        repartition_across_cluster(sampled, "digest").dropDuplicates(["digest"])
    )


def _select_discriminative_terms(
    confirmed: DataFrame, unlabelled: DataFrame, n_unlabelled: int
) -> list[str]:
    """Return the terms that are significantly more frequent in confirmed texts than in the unlabelled corpus."""
    exploded_terms = F.explode(
        make_batched_udf(
            lambda: lambda text: list(_extract_term_features(text)), "array<string>"
        )("text")
    ).alias("term")
    confirmed_counts = (
        confirmed.select(exploded_terms).groupBy("term").agg(F.count("*").alias("seen"))
    )
    candidates = materialize(confirmed_counts.filter("seen > 1"))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(_extract_term_features(text.as_py()).keys())
                if len(counts) >= _TERM_BATCH_SIZE:
                    yield pa.record_batch(
                        {"term": list(counts), "texts": list(counts.values())}
                    )
                    counts.clear()
        if counts:
            yield pa.record_batch(
                {"term": list(counts), "texts": list(counts.values())}
            )

    partial_counts = unlabelled.select("text").mapInArrow(
        count_terms, "term string, texts long"
    )
    corpus_counts = (
        apply_bloom_filter(partial_counts, candidates, "term")
        .groupBy("term")
        .sum("texts")
    )
    observed = F.col("seen")
    expected = F.coalesce("sum(texts)", F.lit(1)) * (
        stored_size(confirmed).rows / n_unlabelled
    )
    log_likelihood_ratio = observed * F.log(observed / expected) - (observed - expected)
    selected_terms = candidates.join(corpus_counts, "term", "left").filter(
        (observed > 2 * expected) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return sorted(term for (term,) in selected_terms.select("term").collect())
