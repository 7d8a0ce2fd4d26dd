"""Connected components by repeated contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.core.joins import lookup_join
from reelforge.runtime import materialize, stored_size

# Reusing a hash seed for a few steps contracts a hub in two steps. Reseeding keeps long chains shrinking.
_STEPS_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each non-isolated node, given an edge list of two same-typed columns.

    Each component is labelled with one of its nodes. Direction, duplicate edges, self-loops and null endpoints
    are ignored. Each step maps every node to the lowest-hash node among itself and its neighbours, which removes
    a constant fraction of the nodes for any graph shape. High-degree nodes are aggregated before the shuffle
    and salted in the joins, and every step is materialized to the shared directory.
    """
    edges = edges.toDF("node", "other").filter("node <> other")
    edge_pair = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    directed_edges = materialize(edges.select(F.inline(edge_pair)).distinct())
    step_leaders = []
    while stored_size(directed_edges).rows:
        step_leaders.append(
            materialize(
                _select_leaders(
                    directed_edges, draw=len(step_leaders) // _STEPS_PER_SEED
                )
            )
        )
        relabelled = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(directed_edges, step_leaders[-1]),
            step_leaders[-1],
        )
        directed_edges = materialize(
            relabelled.filter("node <> other").select("node", "other").distinct()
        )
    if not step_leaders:
        return directed_edges.toDF("node", "component")

    components = step_leaders.pop().select("node", F.col("leader").alias("component"))
    for leaders in reversed(step_leaders):
        joined = lookup_join(
            leaders, components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _select_leaders(edges: DataFrame, draw: int) -> DataFrame:
    node_hash = F.xxhash64(F.lit(draw), "node")
    neighbour_hash = F.xxhash64(F.lit(draw), "other")
    leader = F.when(
        F.min(neighbour_hash) < node_hash, F.min_by("other", neighbour_hash)
    ).otherwise(F.col("node"))
    return edges.groupBy("node").agg(
        leader.alias("leader"), F.count("*").alias("degree")
    )


def _relabel_and_reverse_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge's source with its leader and reverse the edge. ``was`` keeps edges distinct for salting."""
    joined = lookup_join(edges, leaders, "node", counts="degree")
    return joined.select(
        F.col("other").alias("node"),
        F.col("leader").alias("other"),
        F.col("node").alias("was"),
    )
