"""Cluster near duplicates using circulant MinHash, LSH banding and exact verification, without enumerating all pairs.

1. Documents with identical shingle sets are collapsed into one *node*, so duplicates add no further work.
2. Nodes with a matching band share a bucket. Each is verified only against the bucket's most central node (the
   *pivot*), which takes linear time for any group size. Nodes that match the same pivot form a *star* cluster.
3. Buckets that still span multiple stars may contain more edges. ``set_join`` finds all of them exactly.
4. The connected components of the resulting graph are the duplicate groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from reelforge.llm.batches import make_batched_udf
from reelforge.llm.components import connected_components
from reelforge.llm.corpus import filter_kept_documents, or_empty, row_key
from reelforge.llm.minhash import (
    SimilarityConfig,
    hash_bands,
    build_permutations,
    hash_shingles,
    compute_signature,
)
from reelforge.llm.set_join import find_cross_cluster_edges
from reelforge.operators.core.joins import (
    lookup_join,
    apply_bloom_filter,
    sparse_left_join,
)
from reelforge.runtime import materialize

DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Text is tokenised on ASCII whitespace, and only A to Z are lowercased. Every match is verified against both
    full sets of 64-bit shingle hashes. A text without words matches nothing. Rows are matched by text, never
    by id. Non-null ids take precedence over null ids, and duplicate rows get the same result.
    """
    return _assign_components(docs, similarity).select(
        "row.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, unmodified and deduplicated by id and text."""
    return filter_kept_documents(docs, _assign_components(docs, similarity))


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = materialize(_compute_sketches(docs, similarity))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("row").alias("row"),
            F.min("row.doc_id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    bucket_members = _get_bucket_members(nodes)
    candidate_sets = _build_candidate_sets(docs, nodes, bucket_members, similarity)
    star_clusters = _assign_star_clusters(candidate_sets, similarity)
    cross_cluster_edges = find_cross_cluster_edges(
        _find_unresolved_nodes(candidate_sets, bucket_members, star_clusters),
        similarity,
    )
    components = connected_components(star_clusters.union(cross_cluster_edges))

    assigned_nodes = (
        nodes.drop("row", "buckets")
        .join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
    )
    assigned_nodes = materialize(
        assigned_nodes.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = assigned_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id"), F.count("*").alias("n_nodes")
    )
    component_lookup = lookup_join(
        assigned_nodes, component_ids, "component", counts="n_nodes"
    ).select("fingerprint", "component_id")
    assignments = sparse_left_join(
        sketches.drop("buckets"), component_lookup, "fingerprint"
    )
    assignments = assignments.withColumn(
        "component_id", F.coalesce("component_id", "row.doc_id")
    )
    return assignments.withColumn(
        "kept", F.col("row.doc_id").eqNullSafe(F.col("component_id"))
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    permutations = docs.sparkSession.sparkContext.broadcast(
        build_permutations(similarity)
    )

    def compute_sketch(text: bytes) -> tuple:
        shingles = hash_shingles(text, similarity.shingle_words)
        buckets = (
            hash_bands(
                compute_signature(shingles, *permutations.value), similarity.band_rows
            )
            if len(shingles)
            else []
        )
        return len(shingles), xxh3_128_hexdigest(shingles.tobytes()), buckets

    sketch_udf = make_batched_udf(
        lambda: compute_sketch,
        "struct<n_shingles: long, fingerprint: string, buckets: array<long>>",
    )
    return docs.select(
        row_key(), sketch_udf(or_empty("text").cast("binary")).alias("sketch")
    ).select("row", "sketch.*")


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``centrality`` for buckets with more than one node.

    Centrality is the total size of a node's buckets. An original text shares bands with the largest number
    of its near copies, so it scores highest.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
    )
    bucket_members = lookup_join(
        apply_bloom_filter(node_buckets, shared_buckets, "bucket"),
        shared_buckets,
        "bucket",
        counts="n_nodes",
    )
    centrality = F.sum("n_nodes").over(Window.partitionBy("node"))
    return materialize(
        bucket_members.select("bucket", "node", centrality.alias("centrality"))
    )


def _build_candidate_sets(
    docs: DataFrame,
    nodes: DataFrame,
    bucket_members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each candidate node's ``shingles`` and bucket ``pivots``. Only candidate texts are shuffled."""
    pivots = bucket_members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("pivot"),
        F.count("*").alias("n_nodes"),
    )
    candidates = lookup_join(
        bucket_members, pivots, "bucket", counts="n_nodes"
    ).groupBy("node", "centrality")
    candidates = materialize(
        candidates.agg(F.collect_set("pivot").alias("pivots")).join(
            nodes.select("node", "row"), "node"
        )
    )
    texts = apply_bloom_filter(
        docs.select(row_key(), F.col("text").cast("binary")), candidates, "row"
    ).dropDuplicates(["row"])
    shingles_udf = make_batched_udf(
        lambda: lambda text: hash_shingles(text, similarity.shingle_words),
        "array<long>",
    )
    candidate_texts = texts.join(candidates.hint("merge"), "row")
    return materialize(
        candidate_texts.select(
            "node", "centrality", "pivots", shingles_udf("text").alias("shingles")
        )
    )


def _assign_star_clusters(
    candidate_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` to a ``star``: the most central among the node itself and its verified matching pivots."""
    candidate_pairs = candidate_sets.select(
        "node", "shingles", F.explode("pivots").alias("rank")
    ).withColumn("pivot", F.col("rank.node"))
    pivots = candidate_pairs.filter("node = pivot").select(
        "pivot", F.col("shingles").alias("pivot_shingles")
    )
    shingle_cols = [
        F.array_intersect("shingles", "pivot_shingles"),
        "shingles",
        "pivot_shingles",
    ]
    is_match = similarity.links(
        *[F.size(shingles).cast("long") for shingles in shingle_cols]
    )
    verified_ranks = lookup_join(
        candidate_pairs.filter("node <> pivot"), pivots, "pivot"
    ).select("node", F.when(is_match, F.col("rank")))
    star_candidates = candidate_sets.select(
        "node", F.struct("centrality", "node").alias("rank")
    ).union(verified_ranks)
    return materialize(
        star_candidates.groupBy("node").agg(F.max("rank")["node"].alias("star"))
    )


def _find_unresolved_nodes(
    candidate_sets: DataFrame, bucket_members: DataFrame, star_clusters: DataFrame
) -> DataFrame:
    """Return ``node``, ``star`` and ``shingles`` for nodes that share a bucket with another star cluster."""
    clustered_members = materialize(
        bucket_members.join(star_clusters, "node").select("bucket", "node", "star")
    )
    bucket_stats = clustered_members.groupBy("bucket").agg(
        (F.min("star") < F.max("star")).alias("mixed"), F.count("*").alias("n_nodes")
    )
    nodes = (
        lookup_join(clustered_members, bucket_stats, "bucket", counts="n_nodes")
        .filter("mixed")
        .select("node", "star")
    )
    nodes = materialize(nodes.distinct())
    return materialize(
        apply_bloom_filter(
            candidate_sets.select("node", "shingles"), nodes, "node"
        ).join(nodes.hint("merge"), "node")
    )
