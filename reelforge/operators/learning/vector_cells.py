"""Approximate nearest-neighbour search over feature vectors, using a k-means inverted file (IVF) index.

Each point is assigned to its nearest cell and probes the few closest cells. With about sqrt(n) cells, the cost is
O(n^1.5) instead of O(n^2). The distance to a point's k-th nearest neighbour in its own cell bounds the search
radius, so the other cells return only the few candidates within it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.core.parcels import (
    BLOB_SCHEMA,
    dealt,
    deserialise_blobs,
    group_indices_by_tile,
)
from reelforge.operators.core.tiles import (
    MAX_TASKS,
    by_tile,
    search_in_tiles,
    compute_tile_count,
)
from reelforge.runtime import materialize, register_pickle_by_value, stored_size

register_pickle_by_value(__name__)

# Maximum number of points used to fit the centroids, sampled by hash.
SAMPLE_SIZE = 50_000
_LLOYD_STEPS = 6
# Minimum number of cells to probe per point, and of candidates they must hold per requested neighbour.
_LEAST_CELLS, _CANDIDATES = 12, 20
_MAX_DISTANCES_PER_CHUNK = 250_000
# Number of points whose candidates are merged in one tile.
_POINTS_PER_TILE = 4_000
# Tolerance that exceeds any rounding error in a distance.
_MARGIN = 1e-8


def find_nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return each point's approximate ``k`` nearest neighbours as ``point``, ``other`` and squared ``distance``.

    The input must be materialized, with a unique ``point`` id and its ``scaled`` vector. A neighbour is missed only
    if its cell is too distant to be probed.
    """
    return find_nearest_neighbour_lists(points, k).select(
        "point", F.inline(F.arrays_zip("other", "distance"))
    )


def find_nearest_neighbour_lists(points: DataFrame, k: int) -> DataFrame:
    """Like ``find_nearest_neighbours``, but return one row per ``point`` with arrays sorted nearest first."""
    centroids, cell_sizes = _fit_centroids(points)
    max_cells = min(
        max((np.sort(cell_sizes).cumsum() < _CANDIDATES * k).sum() + 1, _LEAST_CELLS),
        len(centroids),
    )

    def select_probe_cells(vectors: pa.Array) -> pa.Array:
        selected = []
        for chunk in split_into_chunks(
            vectors.flatten().to_numpy().reshape(len(vectors), -1), len(centroids)
        ):
            distances = squared_distances(chunk, centroids).round(9)
            order = np.sort(distances.argpartition(max_cells - 1)[:, :max_cells])
            order = np.take_along_axis(
                order, np.take_along_axis(distances, order, 1).argsort(stable=True), 1
            )
            n_cells = (cell_sizes[order].cumsum(1) < _CANDIDATES * k).sum(1) + 1
            selected += [
                cell_ids[: max(count, _LEAST_CELLS)]
                for cell_ids, count in zip(order, n_cells, strict=True)
            ]
        return pa.array(selected, pa.list_(pa.int64()))

    def add_search_radius(probes: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        others = np.stack(entries["scaled"])
        radius = np.inf
        if len(others) > k:
            chunks = split_into_chunks(np.stack(probes["scaled"]), len(others))
            radius = np.concatenate(
                [
                    np.partition(squared_distances(chunk, others), k)[:, k].copy()
                    for chunk in chunks
                ]
            )
        return probes.drop(columns=["group", "tile", "task"]).assign(
            radius=radius + _MARGIN
        )

    def search_tile(probes: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        blobs = list(dealt(_search_within_radius(probes, entries, k)))
        return pa.Table.from_batches(blobs).to_pandas() if blobs else pd.DataFrame()

    def merge_candidates(blobs: pa.Table) -> pa.Table:
        return _top_k_neighbours(deserialise_blobs(blobs), k)

    probe_cells = F.arrow_udf(select_probe_cells, "array<long>")("scaled")
    with_cells = materialize(
        points.select("point", "scaled", probe_cells.alias("cells"))
    )
    assigned = with_cells.withColumn("group", F.col("cells")[0])
    entries = assigned.drop("cells")
    schema = "point long, scaled array<double>, cells array<long>, radius double"
    with_radius = materialize(
        search_in_tiles(assigned, entries, add_search_radius, schema)
    )
    probes = with_radius.selectExpr(
        "explode(cells) AS group", "point", "scaled", "radius"
    )
    n_tasks = min(
        compute_tile_count(
            points.sparkSession, stored_size(points).rows / _POINTS_PER_TILE
        ),
        MAX_TASKS,
    )
    candidates = by_tile(
        search_in_tiles(probes, entries, search_tile, BLOB_SCHEMA), n_tasks
    )
    return candidates.applyInArrow(
        merge_candidates, "point long, other array<long>, distance array<double>"
    )


def _search_within_radius(
    probes: pd.DataFrame, entries: pd.DataFrame, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's ``k`` nearest entries within its ``radius``, with its ``tile``, excluding self-matches."""
    vectors = np.stack(probes["scaled"])
    others = np.stack(entries["scaled"])
    radii = probes["radius"].to_numpy()
    probe_ids = probes["point"].to_numpy()
    other_ids = entries["point"].to_numpy()
    sq_norms = (vectors**2).sum(1)
    other_sq_norms = (others**2).sum(1)
    doubled_others = 2 * others.T
    for chunk in split_into_chunks(np.arange(len(vectors)), len(others)):
        products = vectors[chunk] @ doubled_others
        thresholds = radii[chunk] - sq_norms[chunk]
        partial_distances = other_sq_norms - products
        rows_to_prune = np.flatnonzero(
            (partial_distances <= thresholds[:, None]).sum(1, np.int32) > k + 1
        )
        if len(rows_to_prune):
            thresholds[rows_to_prune] = (
                np.partition(partial_distances[rows_to_prune], k)[:, k] + _MARGIN
            )
        rows, columns = np.divmod(
            np.flatnonzero(partial_distances <= thresholds[:, None]), len(others)
        )
        distance = np.maximum(
            sq_norms[chunk][rows] + other_sq_norms[columns] - products[rows, columns], 0
        ).round(9)
        point = probe_ids[chunk][rows]
        other = other_ids[columns]
        matches = {
            "tile": point // _POINTS_PER_TILE,
            "point": point,
            "other": other,
            "distance": distance,
        }
        yield pa.record_batch(matches).filter(point != other)


def _top_k_neighbours(pairs: pa.Table, k: int) -> pa.Table:
    other_ids = pairs["other"].to_numpy()
    distances = pairs["distance"].to_numpy()
    points = []
    top_indices = []
    for point, indices in group_indices_by_tile(pairs["point"].to_numpy()):
        points.append(point)
        top_indices.append(
            indices[np.lexsort((other_ids[indices], distances[indices]))[:k]]
        )
    offsets = np.cumsum([0, *map(len, top_indices)])
    flat_indices = np.concatenate(top_indices)
    arrays = [
        pa.ListArray.from_arrays(offsets, values[flat_indices])
        for values in (other_ids, distances)
    ]
    return pa.table([points, *arrays], ["point", "other", "distance"])


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances, with shape ``(len(points), len(others))``."""
    return np.maximum(
        (points**2).sum(1)[:, None] + (others**2).sum(1) - 2 * points @ others.T, 0
    )


def split_into_chunks(rows: np.ndarray, n_others: int) -> list[np.ndarray]:
    """Split ``rows`` into chunks to bound the memory used by their distances to ``n_others`` vectors."""
    return np.array_split(rows, len(rows) * n_others // _MAX_DISTANCES_PER_CHUNK + 1)


def _fit_centroids(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means on a sample and return the centroids and the estimated number of points per cell."""
    n_points = stored_size(points).rows
    arrow_sample = (
        points.orderBy(F.xxhash64("point"))
        .select("scaled")
        .limit(SAMPLE_SIZE)
        .toArrow()["scaled"]
    )
    sample = (
        arrow_sample.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(arrow_sample), -1)
    )
    centroids = sample[: min(math.isqrt(n_points), len(sample) // 10 + 1)]
    for _ in range(_LLOYD_STEPS):
        labels = np.concatenate(
            [
                squared_distances(chunk, centroids).argmin(1)
                for chunk in split_into_chunks(sample, len(centroids))
            ]
        )
        clusters = pd.DataFrame(sample).groupby(labels)
        centroids = clusters.mean().to_numpy()
    return centroids, clusters.size().to_numpy() * n_points / len(sample)
