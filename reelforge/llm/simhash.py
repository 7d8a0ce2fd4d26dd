"""Near-duplicate detection by Hamming distance between SimHash fingerprints, using Golay-code fuzzy hashing.

Each fingerprint is split into three segments in cyclic order. If two fingerprints differ in at most two bits, some
segment matches exactly and the next differs in at most one bit. A *bucket* key therefore combines one segment's exact
bits with a ``golay`` codeword near the next segment. Each fingerprint has three home buckets and probes about thirteen
more, and every near-duplicate lands in one of its home buckets. Only fingerprints and ids are shuffled.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from reelforge.errors import JobError
from reelforge.llm import golay
from reelforge.llm.batches import make_batched_udf
from reelforge.llm.components import connected_components
from reelforge.llm.corpus import filter_kept_documents, or_empty, row_key
from reelforge.operators.core.joins import (
    lookup_join,
    apply_bloom_filter,
    sparse_left_join,
)
from reelforge.runtime import materialize

SHINGLE_WORDS, MAX_DISTANCE = 3, 2
# Buckets with more fingerprints than this are linked via midpoints instead of pairwise comparison.
MAX_PAIRWISE_BUCKET_SIZE = 64

_BITS, _SEED = 64, 42
# Bit offset and width of each segment.
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]
_SHINGLE_BATCH_SIZE = 1 << 15


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bitwise majority of the XXH64 hashes of the text's shingles.

    Text is split on ASCII whitespace and only A to Z are lowercased. Repeated shingles count each time, and a
    tied bit is 0. A text with too few words forms a single shingle, and a null or blank text gets 0.
    """
    fingerprint_udf = make_batched_udf(
        lambda: lambda text: _compute_fingerprint(text, shingle_words), "long"
    )
    return docs.withColumn(
        "fingerprint", fingerprint_udf(or_empty("text").cast("binary"))
    )


def group_by_simhash(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    max_pairwise_size: int = MAX_PAIRWISE_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` (its component's minimum id) and ``kept``.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, never by their ids. Texts
    without words share the fingerprint 0 and are linked like any others. Non-null ids take precedence over null ids,
    duplicate rows get identical results, other columns are ignored, and empty input gives an empty result.
    """
    grouped = _assign_components(
        docs.select("doc_id", "text"), max_distance, shingle_words, max_pairwise_size
    )
    return grouped.select("doc_id", "fingerprint", "component_id", "kept")


def drop_by_simhash(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    max_pairwise_size: int = MAX_PAIRWISE_BUCKET_SIZE,
) -> DataFrame:
    """Drop near-duplicates, returning the rows that ``group_by_simhash`` keeps with all their columns.

    Rows with the same id and text are deduplicated. Null and blank texts form one group, so one of them is kept.
    """
    return filter_kept_documents(
        docs,
        _assign_components(
            docs.select("doc_id", "text", row_key()),
            max_distance,
            shingle_words,
            max_pairwise_size,
        ),
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_pairwise_size: int = MAX_PAIRWISE_BUCKET_SIZE,
) -> DataFrame:
    """Return verified edges (``fingerprint``, ``other``) connecting all distinct fingerprints within ``max_distance``.

    In buckets of up to ``max_pairwise_size`` fingerprints, ``is_home`` members are compared with the rest. Members of
    larger buckets, such as thousands of variants of one page, are linked via midpoints. Connectivity is preserved.
    """
    if not 0 <= max_distance < len(_SEGMENTS):
        raise JobError(
            f"The distance must lie between 0 and {len(_SEGMENTS) - 1} bits, not {max_distance}."
        )
    entries = _assign_buckets(fingerprints)
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.max("is_home").alias("is_lived_in")
    )
    candidate_buckets = materialize(
        bucket_stats.filter("size > 1 AND is_lived_in").select("bucket", "size")
    )
    members = materialize(
        lookup_join(
            apply_bloom_filter(entries, candidate_buckets, "bucket"),
            candidate_buckets,
            "bucket",
            counts="size",
        )
    )

    small_bucket_members = members.filter(F.col("size") <= max_pairwise_size)
    candidate_pairs = small_bucket_members.filter("is_home").join(
        small_bucket_members.selectExpr("bucket", "fingerprint AS other").hint("merge"),
        "bucket",
    )
    large_bucket_members = (
        members.filter(F.col("size") > max_pairwise_size)
        .select("fingerprint")
        .distinct()
    )
    edges = (
        candidate_pairs.filter("fingerprint < other")
        .select("fingerprint", "other")
        .union(_link_via_midpoints(large_bucket_members))
    )
    return edges.filter(
        F.expr("bit_count(fingerprint ^ other)").between(1, max_distance)
    )


def _assign_components(
    docs: DataFrame, max_distance: int, shingle_words: int, max_pairwise_size: int
) -> DataFrame:
    doc_fingerprints = materialize(with_fingerprints(docs, shingle_words).drop("text"))
    aggregates = F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
    nodes = materialize(doc_fingerprints.groupBy("fingerprint").agg(*aggregates))
    components = connected_components(
        link_similar_fingerprints(
            nodes.select("fingerprint"), max_distance, max_pairwise_size
        )
    )

    clustered_nodes = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered_nodes = clustered_nodes.filter("copies > 1 OR component IS NOT NULL")
    clustered_nodes = materialize(
        clustered_nodes.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = clustered_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id"), F.count("*").alias("n_nodes")
    )
    assignments = lookup_join(
        clustered_nodes, component_ids, "component", counts="n_nodes"
    ).select("fingerprint", "component_id")
    grouped = sparse_left_join(doc_fingerprints, assignments, "fingerprint")
    grouped = grouped.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return grouped.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*[islice(words, start, None) for start in range(width)], strict=False),
    )
    hashes = map(xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, _BITS)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), signed=True
    )


def _assign_buckets(fingerprints: DataFrame) -> DataFrame:
    """Explode each ``fingerprint`` into one row per ``bucket``, with ``is_home`` flagging its home buckets."""

    def extract_segment(index: int) -> Column:
        offset, width = _SEGMENTS[index % len(_SEGMENTS)]
        return F.shiftrightunsigned("fingerprint", offset).bitwiseAND((1 << width) - 1)

    segment_pairs = [
        F.struct(
            (extract_segment(index) * len(_SEGMENTS) + index).alias("exact"),
            extract_segment(index + 1).alias("fuzzy"),
        )
        for index in range(len(_SEGMENTS))
    ]
    decoded = golay.with_nearby_codewords(
        fingerprints.select("fingerprint", F.inline(F.array(*segment_pairs))), "fuzzy"
    )
    bucket = F.shiftleft("exact", golay.INDEX_BITS) + F.col("codeword")
    return decoded.select(bucket.alias("bucket"), "fingerprint", "is_home")


def _link_via_midpoints(fingerprints: DataFrame) -> DataFrame:
    """Link near-duplicate fingerprints through a shared midpoint at most one bit from each.

    A midpoint has at most 65 such fingerprints. Each is linked to a single representative: the midpoint itself
    if it is present, and otherwise the smallest fingerprint.
    """
    flip_mask = F.expr(f"if(place = {_BITS}, 0L, 1L << place)")
    midpoints = fingerprints.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(_BITS)))
    )
    midpoints = midpoints.select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(flip_mask).alias("midpoint")
    )
    midpoint_window = Window.partitionBy("midpoint").orderBy(
        F.col("fingerprint") != F.col("midpoint"), "fingerprint"
    )
    return midpoints.select(
        "fingerprint", F.first("fingerprint").over(midpoint_window).alias("other")
    )
