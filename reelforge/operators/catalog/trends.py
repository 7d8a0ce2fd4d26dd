"""Popularity, runtime and cast size by release year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelforge.functions.text import title_year
from reelforge.operators.catalog.cleaning import with_enrichment
from reelforge.operators.ratings.statistics import popularity

FIRST_YEAR, LAST_YEAR = 1920, 2025


def filter_by_release_year(
    movies: DataFrame,
    enriched: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return enriched movies with a ``release_year`` between ``first_year`` and ``last_year``, inclusive."""
    movie_years = movies.select("movie_id", title_year("title").alias("release_year"))
    return with_enrichment(
        movie_years.filter(F.col("release_year").between(first_year, last_year)),
        enriched,
        "inner",
    )


def aggregate_by_year(movies: DataFrame, ratings: DataFrame | None) -> DataFrame:
    """Compute the movie count, rating row count, mean runtime and mean cast size per release year."""
    if ratings is None:
        with_popularity = movies.withColumn("popularity", F.lit(0))
    else:
        with_popularity = movies.join(popularity(ratings), "movie_id", "left").fillna(
            {"popularity": 0}
        )
    return with_popularity.groupBy("release_year").agg(
        F.count("*").alias("movie_count"),
        F.sum("popularity").alias("total_ratings"),
        F.avg("runtime").alias("avg_runtime"),
        F.avg("cast_size").alias("avg_cast_size"),
    )


def with_moving_averages(yearly_stats: DataFrame, window_size: int = 5) -> DataFrame:
    """Add trailing moving averages over ``window_size`` rows, regardless of gaps between years.

    The window is unpartitioned, but holds only one row per year.
    """
    window = Window.orderBy("release_year").rowsBetween(1 - window_size, 0)
    return yearly_stats.withColumns(
        {
            "runtime_smooth": F.avg("avg_runtime").over(window),
            "cast_smooth": F.avg("avg_cast_size").over(window),
        }
    )
