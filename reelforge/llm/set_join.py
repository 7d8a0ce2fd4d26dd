"""Exact set similarity join between star clusters of shingle sets, for buckets that a single pivot cannot resolve.

Prefix and positional filters (Xiao, Wang, Lin and Yu, WWW 2008) evaluate each set individually, pruning those
that share only boilerplate or differ too much from all others. The remaining candidates are grouped into connected
components (``neighbourhood``). Within each, overlaps are counted with an inverted index, in tiles of bounded size.
The number of candidates is never capped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelforge.llm.components import connected_components
from reelforge.llm.minhash import SimilarityConfig
from reelforge.operators.core.joins import lookup_join, apply_bloom_filter
from reelforge.runtime import materialize, repartition_across_cluster
from reelforge.settings import Limit

# Target number of shingles on each side (probe and index) of a tile.
TILE_SHINGLES = Limit("spark.reelforge.tileShingles", 300_000)
# Components with only a few tiles are split further, into up to this many blocks, to avoid straggler tasks.
_FEW_BLOCKS = 6


def find_cross_cluster_edges(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cluster edges (``star``, ``other``) with the same connectivity as an all-pairs similarity join.

    ``shingle_sets`` should already be materialized.
    """
    candidates = _find_candidate_nodes(shingle_sets, similarity)
    candidate_sets = apply_bloom_filter(
        shingle_sets.select("node", "shingles"), candidates, "node"
    ).join(candidates.hint("merge"), "node")

    def make_tile(is_probe: bool, probe_block: Column, index_block: Column) -> Column:
        return F.struct(
            F.lit(is_probe).alias("probing"),
            probe_block.alias("row"),
            index_block.alias("column"),
        )

    def make_block_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    index_tiles = F.transform(
        make_block_ids("n_rows"),
        lambda row: make_tile(False, row, F.pmod(F.xxhash64("node"), "n_columns")),
    )
    probe_tiles = F.transform(
        make_block_ids("n_columns"),
        lambda column: make_tile(True, F.pmod(F.xxhash64("node"), "n_rows"), column),
    )
    tiles = F.when(F.col("star") == F.col("main_star"), index_tiles).otherwise(
        F.concat(index_tiles, probe_tiles)
    )
    tile_keys = ["neighbourhood", "row", "column"]
    partitioned = repartition_across_cluster(
        candidate_sets.select("neighbourhood", "star", "shingles", F.inline(tiles)),
        *tile_keys,
    )
    return partitioned.groupBy(*tile_keys).applyInArrow(
        lambda table: _find_spanning_edges(table, similarity), "star long, other long"
    )


def _find_candidate_nodes(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that pass the filters, each with its connected component and that component's tile layout.

    The largest cluster in a component appears only on the index side, so it is not compared with itself.
    """
    blocking_keys = _build_blocking_keys(shingle_sets, similarity)
    components = connected_components(blocking_keys.select("star", "hub")).toDF(
        "star", "neighbourhood"
    )
    nodes = materialize(
        lookup_join(
            blocking_keys.select("node", "star", "size").distinct(), components, "star"
        )
    )
    cluster_sizes = nodes.groupBy("neighbourhood", "star").agg(
        F.sum("size").alias("size"), F.count("*").alias("n_nodes")
    )
    tile_shingles = TILE_SHINGLES.of(shingle_sets.sparkSession)

    def count_blocks(n_shingles: Column) -> Column:
        full_blocks = n_shingles / tile_shingles
        return F.ceil(
            F.greatest(
                full_blocks, F.least(full_blocks * _FEW_BLOCKS, F.lit(_FEW_BLOCKS))
            )
        )

    tile_layouts = cluster_sizes.groupBy("neighbourhood").agg(
        F.max_by("star", "size").alias("main_star"),
        count_blocks(F.sum("size") - F.max("size")).alias("n_rows"),
        count_blocks(F.sum("size")).alias("n_columns"),
        F.sum("n_nodes").alias("n_nodes"),
    )
    return materialize(
        lookup_join(nodes, tile_layouts, "neighbourhood", counts="n_nodes").filter(
            "n_rows > 0"
        )
    )


def _build_blocking_keys(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node``, ``star``, ``size`` and the blocking key ``hub``.

    Any two similar nodes in different clusters share a blocking key. Shingles are ordered from rare to common.
    The overlap of two sets is bounded by the number of shingles in each from their rarest shared one onwards
    (``remains``), which in turn bounds the size of a matching set (``room``).
    """
    postings = shingle_sets.select(
        "node", "star", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    postings = postings.select(
        "node", "star", "size", F.explode("shingles").alias("shingle")
    )
    n_nodes = F.count("*").alias("n_nodes")
    is_cross_cluster = (F.min("star") < F.max("star")).alias("mixed")
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(n_nodes, is_cross_cluster)
        .filter("mixed")
        .drop("mixed")
    )
    postings = lookup_join(
        apply_bloom_filter(postings, shared_shingles, "shingle"),
        shared_shingles,
        "shingle",
        counts="n_nodes",
    )

    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("n_nodes"), "shingle"))
        .cast("long")
    )
    max_match_size = F.expr(
        f"remains * {100 + similarity.percent} div {similarity.percent} - size"
    )
    prefixes = materialize(
        postings.withColumn("remains", max_overlap)
        .filter(100 * F.col("remains") >= similarity.percent * F.col("size"))
        .select("shingle", "node", "star", "size", max_match_size.alias("room"))
    )
    shingle_bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        F.max_by("star", "room").alias("hub"),
        is_cross_cluster,
        n_nodes,
    )
    candidates = lookup_join(prefixes, shingle_bounds, "shingle", counts="n_nodes")
    candidates = candidates.filter("mixed AND room >= least_size AND size <= most_room")
    return materialize(candidates.select("node", "star", "size", "hub").distinct())


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Count each probe's exact overlap with the indexed sets, and keep only edges that merge separate clusters."""
    shingle_sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    cluster_ids = tile["star"].to_numpy().copy()
    is_probe = tile["probing"].to_numpy()
    set_ids, shingles = np.repeat(np.arange(len(shingle_sets)), sizes), np.concatenate(
        shingle_sets
    )
    set_ids, shingles = set_ids[~is_probe[set_ids]], shingles[~is_probe[set_ids]]
    order = np.argsort(shingles)
    set_ids, shingles = set_ids[order], shingles[order]

    edges = []
    for probe in np.flatnonzero(is_probe):
        starts = np.searchsorted(shingles, shingle_sets[probe], "left")
        lengths = np.searchsorted(shingles, shingle_sets[probe], "right") - starts
        posting_indices = np.arange(lengths.sum()) + np.repeat(
            starts - (np.cumsum(lengths) - lengths), lengths
        )
        overlaps = np.bincount(set_ids[posting_indices], minlength=len(shingle_sets))
        matched_clusters = np.unique(
            cluster_ids[
                similarity.links(overlaps, sizes[probe], sizes)
                & (cluster_ids != cluster_ids[probe])
            ]
        )
        edges += [(cluster_ids[probe], other) for other in matched_clusters]
        cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[probe]
    pairs = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"star": pairs[:, 0], "other": pairs[:, 1]})
