"""Two-dimensional PCA projection of a feature space, and movie sampling for plots."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.expressions import literal
from reelforge.operators.learning.features import FEATURES_COL
from reelforge.operators.learning.spaces import FeatureSpace
from reelforge.operators.ratings.splits import seeded_hash
from reelforge.runtime import (
    local_table,
    materialize,
    register_pickle_by_value,
    stored_size,
)

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

COMPONENTS = 2
# Basis size for subspace iteration. Spaces with at most this many dimensions are solved exactly in one pass.
_SUBSPACE_DIMENSIONS = 48
_MAX_PASSES, _TOLERANCE = 100, 1e-11


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model with each component's explained variance ratio and per-dimension ``loadings``."""

    space: FeatureSpace
    loadings: np.ndarray
    variance_shares: list[float | None]

    @classmethod
    def fit(cls, space: FeatureSpace) -> PrincipalAxes:
        """Fit PCA on all movies. Each component's largest absolute loading is made positive for deterministic signs.

        Subspace iteration avoids building the covariance matrix, which is quadratic in the number of genres.
        """
        n_dims = len(space.dimensions)
        loadings = np.zeros((COMPONENTS, n_dims))
        if not n_dims:
            return cls(space, loadings, [None] * COMPONENTS)

        vectors = space.with_vectors().select(*_vector_entries())
        mean = _mean_vector(space)
        product = np.random.default_rng(0).normal(
            size=(n_dims, min(n_dims, _SUBSPACE_DIMENSIONS))
        )
        for _ in range(_MAX_PASSES):
            basis, _ = np.linalg.qr(product)
            product = _multiply_gram_matrix(vectors, basis) / space.size - np.outer(
                mean, mean @ basis
            )
            eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
            eigvals = eigvals[::-1][:COMPONENTS]
            eigvecs = eigvecs[:, ::-1][:, :COMPONENTS]
            if (
                np.abs(product @ eigvecs - basis @ eigvecs * eigvals).max()
                <= _TOLERANCE * eigvals[0]
            ):
                break
        else:
            log.warning(
                "The axes have not converged after %s passes; others explain nearly as much.",
                _MAX_PASSES,
            )
        for component, axis in enumerate((basis @ eigvecs).T):
            # Round so that loadings differing only by floating-point noise tie, and the first one sets the sign.
            loadings[component] = axis * np.sign(axis[np.abs(axis).round(9).argmax()])
        variance_ratios = np.maximum(eigvals, 0) / sum(
            dimension.variance for dimension in space.dimensions
        )
        return cls(space, loadings, [*variance_ratios.tolist(), 0.0][:COMPONENTS])

    def project(self, movies: DataFrame) -> DataFrame:
        """Replace the feature vector added by ``with_vectors`` with centred coordinates ``pca_1`` and ``pca_2``."""

        def project_onto(axis: np.ndarray) -> Column:
            if not axis.any():
                return F.lit(0.0)
            weights = literal(axis.tolist(), "array<double>")
            terms = F.zip_with(
                *_vector_entries(), lambda index, value: value * weights[index]
            )
            return F.aggregate(
                terms,
                F.lit(-float(axis @ _mean_vector(self.space))),
                lambda acc, term: acc + term,
            )

        coordinates = {
            f"pca_{component}": project_onto(axis)
            for component, axis in enumerate(self.loadings, start=1)
        }
        return movies.withColumns(coordinates).drop(FEATURES_COL)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of component, feature, loading and variance_share. Constant features have loading 0."""
        names = [dimension.name for dimension in self.space.dimensions]
        rows = [
            (component, name, loading, ratio)
            for component, (axis, ratio) in enumerate(
                zip(self.loadings.tolist(), self.variance_shares, strict=True), 1
            )
            for name, loading in (
                dict.fromkeys(self.space.names, 0.0)
                | dict(zip(names, axis, strict=True))
            ).items()
        ]
        return local_table(
            spark,
            rows,
            "component int, feature string, loading double, variance_share double",
        )


def _mean_vector(space: FeatureSpace) -> np.ndarray:
    return np.array([dimension.mean for dimension in space.dimensions])


def _vector_entries() -> tuple[Column, Column]:
    """Return columns for the stored indices and values of a sparse or dense feature vector."""
    vector = F.unwrap_udt(FEATURES_COL)
    indices = F.coalesce(
        vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    )
    return indices.alias("positions"), vector["values"].alias("values")


def _multiply_gram_matrix(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where ``vectors`` holds the rows of ``X`` in ``_vector_entries`` format."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(basis)
        for batch in batches:
            row_indices = batch["positions"].value_parent_indices().to_numpy()
            col_indices, values = (
                column.flatten().to_numpy() for column in batch.columns
            )
            for i, basis_vector in enumerate(basis.T):
                projections = np.bincount(
                    row_indices, values * basis_vector[col_indices], len(batch)
                )
                sums[:, i] += np.bincount(
                    col_indices, values * projections[row_indices], len(basis)
                )
        yield pa.record_batch({"place": np.arange(sums.size), "part": sums.ravel()})

    totals = (
        vectors.mapInArrow(sum_partition, "place long, part double")
        .groupBy("place")
        .sum("part")
        .toArrow()
    )
    return totals.sort_by("place").column(1).to_numpy().reshape(basis.shape)


def sample_map_movies(movies: DataFrame, size: int = 3000, seed: int = 42) -> DataFrame:
    """Sample up to ``size`` movies, labelled by ``stratum``: all if they fit, else half most-rated and half random."""
    movies = materialize(movies)
    if stored_size(movies).rows <= size:
        return movies.withColumn("stratum", F.lit("all"))
    popular = movies.orderBy(F.desc("rating_count"), "movie_id").limit(size // 2)
    remaining = movies.join(
        F.broadcast(popular.select("movie_id")), "movie_id", "left_anti"
    )
    sampled = remaining.orderBy(seeded_hash(seed, "movie_id"), "movie_id").limit(
        size - size // 2
    )
    return popular.withColumn("stratum", F.lit("popular")).unionByName(
        sampled.withColumn("stratum", F.lit("random"))
    )
