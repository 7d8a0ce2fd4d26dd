"""Tables updated incrementally from the ratings stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.catalog.trends import filter_by_release_year
from reelforge.operators.ratings.statistics import popularity, rating_aggregates
from reelforge.operators.recommend.matrix import live_cells, rating_cells
from reelforge.runtime import materialize
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders
from reelforge.sources.growing import MergedTable
from reelforge.streaming.arrivals import Arrivals


def rating_stats_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the rating statistics table, which keeps the latest row for each movie."""

    def get_latest_stats(rows: DataFrame) -> DataFrame:
        metric_cols = ["rating_count", "avg_rating", "rating_std"]
        return rows.groupBy("movie_id").agg(
            *[F.max_by(name, "batch").alias(name) for name in metric_cols]
        )

    schema = "movie_id long, rating_count long, avg_rating double, rating_std double"
    return MergedTable(
        spark, files.join_path(output_dir, "rating_stats"), schema, get_latest_stats
    )


def stream_rating_stats(
    spark: SparkSession, arrivals: Arrivals, output_dir: str
) -> DataFrame:
    """Maintain each movie's rating count, mean and standard deviation in ``rating_stats``.

    Spark holds one small state row per movie, and each micro-batch writes only the movies it updated.
    """
    table = rating_stats_table(spark, output_dir)
    stats_df = (
        arrivals.read(spark, "ratings")
        .dropna(subset="rating")
        .groupBy("movie_id")
        .agg(*rating_aggregates())
    )
    arrivals.run(stats_df, table.add, table.path, "update")
    return table.read()


def stream_interaction_upserts(
    spark: SparkSession, data_dir: Folders, arrivals: Arrivals, output_dir: str
) -> DataFrame:
    """Upsert incoming ratings into the ``rating_cells`` matrix, avoiding a full rebuild of the recommender.

    The first run seeds the matrix from the ``ratings`` table. Recommendation jobs read it when
    their ``store_dir`` is set to ``output_dir``.
    """
    table = live_cells(spark, output_dir)
    if not table.is_started():
        table.start_with(rating_cells(Dataset(spark, data_dir).ratings))
    arrivals.run(
        arrivals.read(spark, "ratings"),
        lambda df, batch_id: table.add(rating_cells(df), batch_id),
        table.path,
    )
    return table.read()


def yearly_popularity_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the yearly totals table. It has one row per year, so a full snapshot on every batch is cheap."""
    path = files.join_path(output_dir, "yearly_popularity")
    return MergedTable(
        spark,
        path,
        "release_year int, total_ratings long",
        _yearly_totals,
        snapshot_every=1,
    )


def _yearly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("release_year").agg(
        F.sum("total_ratings").alias("total_ratings")
    )


def stream_yearly_popularity(
    spark: SparkSession, data_dir: Folders, arrivals: Arrivals, output_dir: str
) -> DataFrame:
    """Maintain the enriched catalog's rating count per release year in ``yearly_popularity``."""
    dataset = Dataset(spark, data_dir)
    table = yearly_popularity_table(spark, output_dir)
    years_df = materialize(
        filter_by_release_year(dataset.movies, dataset.enriched).select(
            "movie_id", "release_year"
        )
    )

    def count_batch(ratings_df: DataFrame, batch_id: int) -> None:
        # Aggregate by movie before the join to avoid skew from popular movies.
        counts_df = popularity(ratings_df).withColumnRenamed(
            "popularity", "total_ratings"
        )
        table.add(counts_df.join(years_df, "movie_id").drop("movie_id"), batch_id)

    arrivals.run(
        arrivals.read(spark, "ratings").select("movie_id", "rating"),
        count_batch,
        table.path,
    )
    return table.read()
