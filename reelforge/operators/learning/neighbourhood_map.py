"""Distributed t-SNE embedding of a feature space (van der Maaten and Hinton, 2008), fitted on all movies.

Similar movies are partitioned into equal-sized *blocks*, so most nearest-neighbour edges stay within a block.
In each *sweep*, a block is joined to the positions of its movies and their neighbours, then runs multiple
gradient descent steps in its own task. Only a fixed-size mesh that aggregates all positions is collected to the
driver. The blocks' edges are written to a bucketed table to avoid reshuffling them on every sweep.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.operators.core.joins import broadcast_if_small, lookup_join
from reelforge.operators.core.parcels import (
    BLOB_SCHEMA,
    dealt,
    deserialise_blobs,
    build_blob_batch,
)
from reelforge.operators.core.ranking import with_row_number
from reelforge.operators.core.tiles import MAX_TASKS, by_tile
from reelforge.operators.learning.map_descent import (
    MESH_SIDE,
    Mesh,
    run_gradient_descent,
)
from reelforge.operators.learning.projection import PrincipalAxes
from reelforge.operators.learning.spaces import FeatureSpace
from reelforge.operators.learning.vector_cells import find_nearest_neighbour_lists
from reelforge.runtime import (
    materialize,
    materialize_and_measure,
    register_pickle_by_value,
    repartition_across_cluster,
    stored_size,
    work_folder,
)
from reelforge.sources.indexes import BucketedTable

register_pickle_by_value(__name__)

BLOCK_MOVIES = 2_000

# Early exaggeration scales attractive forces for this fraction of the steps, so clusters can form and pass each other.
_EXAGGERATION, _EARLY_SHARE = 12, 0.3
# Neighbours ranked beyond this multiple of the perplexity have negligible Gaussian weight (van der Maaten, 2014).
_NEIGHBOURS_PER_PERPLEXITY = 3
_STEPS_PER_SWEEP = 30
# Mesh padding that leaves room for the embedding to expand during a sweep.
_MARGIN = 15.0
# Masses are summed as fixed-point integers so that the result does not depend on summation order.
_MASS_FIXED_POINT_SCALE = 1 << 20


def with_map_positions(
    space: FeatureSpace,
    perplexity: float = 30,
    iterations: int = 300,
    seed: int = 42,
    block_size: int = BLOCK_MOVIES,
) -> DataFrame:
    """Return the movies with t-SNE coordinates ``map_x`` and ``map_y``. Duplicate vectors are embedded as one point.

    Positions are initialised from PCA with jitter seeded by ``seed``, then optimised for ``iterations`` steps.
    """
    if perplexity <= 0 or block_size < 1:
        raise JobError(
            "The perplexity and the number of movies in a block must be positive."
        )
    points = _initialize_points(space, seed)
    n_points = stored_size(points).rows
    if n_points < 2:
        return space.movies.withColumns({"map_x": F.lit(0.0), "map_y": F.lit(0.0)})

    n_tasks = min(math.ceil(n_points / block_size), MAX_TASKS)
    adjacency = _build_neighbour_lists(
        points, min(perplexity, n_points - 1), block_size, n_tasks
    )
    blocks = BucketedTable.write(
        adjacency, "tile", work_folder(points.sparkSession, "map-links"), n_tasks
    )
    required_points = materialize(
        blocks.whole().selectExpr("tile", "explode(needs) AS point")
    )
    exaggerations = [
        _EXAGGERATION if step < _EARLY_SHARE * iterations else 1
        for step in range(iterations)
    ]
    positions = points.select("point", "x", "y")
    for start in range(0, iterations, _STEPS_PER_SWEEP):
        positions = _run_sweep(
            positions,
            blocks,
            required_points,
            exaggerations[start : start + _STEPS_PER_SWEEP],
        )

    coords = positions.join(points.select("point", "scaled"), "point").selectExpr(
        "scaled", "x AS map_x", "y AS map_y"
    )
    return lookup_join(space.movies, coords, "scaled").select(
        *space.movies.columns, "map_x", "map_y"
    )


def compute_mesh_masses(positions: DataFrame, mesh: Mesh) -> np.ndarray:
    """Sum the points' bilinear weights at each mesh node. All ``x`` and ``y`` coordinates must be inside the mesh."""
    for axis, origin in {"x": mesh.corner.real, "y": mesh.corner.imag}.items():
        positions = positions.withColumn(axis, (F.col(axis) - origin) / mesh.spacing)
        positions = positions.withColumn(
            f"node_{axis}", F.explode(F.array(F.floor(axis), F.floor(axis) + 1))
        )
    scaled_mass = F.expr(
        f"bigint({_MASS_FIXED_POINT_SCALE} * (1 - abs(x - node_x)) * (1 - abs(y - node_y)) + 0.5)"
    )
    node = F.expr(f"node_x * {MESH_SIDE} + node_y").alias("node")
    totals = positions.groupBy(node).agg(F.sum(scaled_mass).alias("parts")).toArrow()
    return np.bincount(
        totals["node"].to_numpy(),
        totals["parts"].to_numpy() / _MASS_FIXED_POINT_SCALE,
        MESH_SIDE**2,
    )


def _initialize_points(space: FeatureSpace, seed: int) -> DataFrame:
    """Assign each distinct ``scaled`` vector an initial ``x`` and ``y`` and a ``point`` ID, ordered by genres first."""
    projected = PrincipalAxes.fit(space).project(space.with_vectors())
    initial_coords = [
        F.round(
            F.min(component)
            + F.hash(F.lit(seed), F.lit(axis), F.min("movie_id")) / 2**38,
            6,
        ).alias(axis)
        for axis, component in {"x": "pca_1", "y": "pca_2"}.items()
    ]
    points = materialize(projected.groupBy("scaled").agg(*initial_coords))
    return materialize(
        repartition_across_cluster(
            with_row_number(points, [F.reverse("scaled")], "point", start=0), "point"
        )
    )


def _build_neighbour_lists(
    points: DataFrame, perplexity: float, block_size: int, n_tasks: int
) -> DataFrame:
    """Build per-block adjacency lists from the symmetrised nearest-neighbour graph of the materialized points.

    The points are distinct and low-dimensional, so each point's in-degree is bounded.
    """
    k = min(
        int(_NEIGHBOURS_PER_PERPLEXITY * perplexity) + 1, stored_size(points).rows - 1
    )

    def compute_weights(distances: pa.Array) -> pa.Array:
        # Points in sparse regions may have fewer than k neighbours.
        sizes = distances.value_lengths().to_numpy()
        padded = np.full((len(distances), k), np.inf)
        is_valid = np.arange(k) < sizes[:, None]
        padded[is_valid] = distances.flatten().to_numpy()
        return pa.ListArray.from_arrays(
            np.append(0, sizes.cumsum()),
            _compute_affinities(padded, perplexity)[is_valid],
        )

    def symmetrise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point_ids = (
                batch["point"]
                .to_numpy()
                .repeat(batch["other"].value_lengths().to_numpy())
            )
            neighbour_ids, weights = (
                batch[name].flatten().to_numpy() for name in ("other", "weight")
            )
            for src, dst in ((point_ids, neighbour_ids), (neighbour_ids, point_ids)):
                yield pa.record_batch(
                    {
                        "tile": src // block_size,
                        "point": src,
                        "other": dst,
                        "weight": weights,
                    }
                )

    knn_df = find_nearest_neighbour_lists(points, k).select(
        "point", "other", F.arrow_udf(compute_weights, "array<double>")("distance")
    )
    blobs = knn_df.toDF("point", "other", "weight").mapInArrow(
        lambda batches: dealt(symmetrise(batches)), BLOB_SCHEMA
    )
    return by_tile(blobs, n_tasks).applyInArrow(
        _build_block_adjacency, f"{BLOB_SCHEMA}, needs array<long>"
    )


def _build_block_adjacency(parcels: pa.Table) -> pa.Table:
    """Merge a block's edges into one blob of weighted adjacency lists, with all referenced point IDs in ``needs``."""
    edges = (
        deserialise_blobs(parcels)
        .group_by(["point", "other"], use_threads=False)
        .aggregate([("weight", "sum")])
    )
    edges = edges.sort_by([("point", "ascending"), ("other", "ascending")])
    points, offsets = np.unique(edges["point"].to_numpy(), return_index=True)
    neighbours = edges["other"].to_numpy()
    weights = (edges["weight_sum"].to_numpy() / 2).astype(np.float32)
    arrays = [
        pa.ListArray.from_arrays(np.append(offsets, len(edges)), values)
        for values in (neighbours, weights)
    ]
    block = build_blob_batch(
        parcels["tile"][0].as_py(),
        pa.table([points, *arrays], ["point", "other", "weight"]),
    )
    return pa.table(block).append_column(
        "needs", pa.array([np.union1d(points, neighbours)])
    )


def _run_sweep(
    positions: DataFrame,
    blocks: BucketedTable,
    required_points: DataFrame,
    exaggerations: list[int],
) -> DataFrame:
    """Run one sweep and return the updated positions. ``required_points`` lists the points each block reads."""
    bounds = F.min("x"), F.max("x"), F.min("y"), F.max("y")
    positions, (min_x, max_x, min_y, max_y) = materialize_and_measure(
        positions, *bounds
    )
    width = max(max_x - min_x, max_y - min_y) + 2 * _MARGIN
    mesh = Mesh(complex(min_x - _MARGIN, min_y - _MARGIN), width / (MESH_SIDE - 1))
    masses = compute_mesh_masses(positions, mesh)

    def update_positions(block: pa.Table, block_positions: pa.Table) -> pa.Table:
        return run_gradient_descent(
            deserialise_blobs(block), block_positions, mesh, masses, exaggerations
        )

    # Each point appears at most once per block, so the join has no hot keys.
    positions_by_block = required_points.join(broadcast_if_small(positions), "point")
    return blocks.cogroup(positions_by_block).applyInArrow(
        update_positions, "point long, x double, y double"
    )


def _compute_affinities(distances: np.ndarray, perplexity: float) -> np.ndarray:
    """Compute row-normalised Gaussian affinities, using bisection to match each row's bandwidth to the perplexity."""
    shifted_distances = distances - distances.min(1, keepdims=True)
    log_precision = np.zeros((len(shifted_distances), 1))
    for step in 10 / 2.0 ** np.arange(20):
        weights = np.exp(-shifted_distances * np.exp(log_precision))
        weights /= weights.sum(1, keepdims=True)
        entropy = -(weights * np.log(weights + 1e-300)).sum(1, keepdims=True)
        log_precision += np.where(entropy > np.log(perplexity), step, -step)
    return weights
