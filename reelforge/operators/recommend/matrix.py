"""The sparse movie-by-user rating matrix, with one row per cell, and the store that persists it between jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.core.joins import fits_broadcast, lookup_join
from reelforge.operators.core.ranking import with_row_number
from reelforge.operators.ratings.statistics import popularity
from reelforge.runtime import materialize, run_concurrently
from reelforge.sources import files
from reelforge.sources.growing import MergedTable

log = logging.getLogger(__name__)

CELL_SCHEMA = "movie_id long, user_id long, rating_sum double, rating_count long"
LIVE_CELLS = "rating_cells"
_MANIFEST = "store.json"


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate non-null ratings into one cell per (movie, user) pair, with their sum and count."""
    return (
        ratings.dropna(subset="rating")
        .groupBy("movie_id", "user_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count("*").alias("rating_count"))
    )


def add_cells(cells: DataFrame) -> DataFrame:
    """Merge cells with the same (movie, user) key by adding their sums and counts."""
    totals = [F.sum(name).alias(name) for name in ("rating_sum", "rating_count")]
    return cells.groupBy("movie_id", "user_id").agg(*totals)


def live_cells(spark: SparkSession, base_dir: str) -> MergedTable:
    """Return the ``rating_cells`` table maintained by a streaming job, with cells summed across all batches."""
    return MergedTable(
        spark, files.join_path(base_dir, LIVE_CELLS), CELL_SCHEMA, add_cells
    )


def movie_vectors(cells: DataFrame) -> DataFrame:
    """Compute each movie's user count (``voters``), the L2 ``norm`` of its rating vector, and its mean rating."""
    return cells.groupBy("movie_id").agg(
        F.count("*").alias("voters"),
        F.sqrt(F.sum(F.col("rating_sum") * F.col("rating_sum"))).alias("norm"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"),
    )


def most_rated(ratings: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` movies by ``popularity``, their number of rating rows."""
    return popularity(ratings).orderBy(F.desc("popularity"), "movie_id").limit(k)


@dataclass(frozen=True)
class RatingMatrix:
    """Materialized ``rating_cells`` and their ``movie_vectors``: all the rating data the recommender needs."""

    cells: DataFrame
    movies: DataFrame

    @staticmethod
    def of(cells: DataFrame) -> RatingMatrix:
        """Materialize ``rating_cells`` and their per-movie aggregates."""
        cells = materialize(cells)
        return RatingMatrix(cells, materialize(movie_vectors(cells)))


@dataclass(frozen=True)
class RecommenderStore(RatingMatrix):
    """A persisted rating matrix, with titles and the contiguous indexes that sparse-matrix libraries expect."""

    users: DataFrame
    titles: DataFrame

    @classmethod
    def build(
        cls, cells: DataFrame, catalog: DataFrame, store_dir: str
    ) -> RecommenderStore:
        """Write and return a store built from ``rating_cells``. It is marked complete only after all writes succeed."""
        spark, cells = cells.sparkSession, materialize(cells)
        user_ids = cells.select("user_id").distinct()
        movies, users = run_concurrently(
            spark,
            lambda: materialize(
                with_row_number(
                    movie_vectors(cells), ["movie_id"], "movie_index", start=0
                )
            ),
            lambda: materialize(
                with_row_number(user_ids, ["user_id"], "user_index", start=0)
            ),
        )
        indexed = lookup_join(
            cells, movies.select("movie_id", "movie_index", "voters"), "movie_id"
        )
        indexed = lookup_join(
            indexed, users, "user_id", costly=not fits_broadcast(movies)
        )
        tables = cls(indexed, movies, users, catalog.select("movie_id", "title"))

        files.write_json(
            spark, files.join_path(store_dir, _MANIFEST), {"complete": False}
        )
        outputs = {
            path: getattr(tables, name) for name, path in cls._paths(store_dir).items()
        }
        store = cls(
            *run_concurrently(
                spark,
                *[
                    partial(files.write_parquet, df, path)
                    for path, df in outputs.items()
                ],
            )
        )
        files.write_json(
            spark, files.join_path(store_dir, _MANIFEST), {"complete": True}
        )
        return store

    @classmethod
    def load(cls, spark: SparkSession, store_dir: str) -> RecommenderStore | None:
        """Load the store from ``store_dir``, or return ``None`` if it is missing, incomplete or unreadable."""
        manifest_path = files.join_path(store_dir, _MANIFEST)
        try:
            if (
                files.exists(spark, manifest_path)
                and files.read_json(spark, manifest_path)["complete"]
            ):
                # mergeSchema reads every Parquet footer, so corrupt files are detected at load time.
                return cls(
                    *[
                        spark.read.parquet(path, mergeSchema=True)
                        for path in cls._paths(store_dir).values()
                    ]
                )
        except (*files.READ_ERRORS, ValueError, KeyError) as error:
            log.warning(
                "The recommender store in %s is unreadable (%s).",
                store_dir,
                type(error).__name__,
            )
        return None

    @classmethod
    def _paths(cls, store_dir: str) -> dict[str, str]:
        return {
            field.name: files.join_path(store_dir, f"{field.name}.parquet")
            for field in fields(cls)
        }
