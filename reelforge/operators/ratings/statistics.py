"""Per-movie rating statistics.

Ratings are aggregated here before any join with the catalog. Map-side partial aggregation handles skew:
even a movie with most of the ratings shuffles only one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.numbers import or_default

# Midpoint of the rating scale, used as the default when a movie's rating is unknown.
NEUTRAL_RATING = 3.0


def rating_aggregates() -> list[Column]:
    """Return the count, mean and sample standard deviation (0 for fewer than two) aggregates of non-null ratings."""
    return [
        F.count("rating").alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        or_default(F.stddev_samp("rating"), 0.0).alias("rating_std"),
    ]


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute each movie's ``popularity`` (its total row count) and ``rating_aggregates``."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("popularity"), *rating_aggregates()
    )


def popularity(ratings: DataFrame) -> DataFrame:
    """Count the rating rows per movie, including null ratings."""
    return rating_stats(ratings).select("movie_id", "popularity")


def rated_movies(ratings: DataFrame) -> DataFrame:
    """Return the mean rating and rating count of every movie that has a non-null rating."""
    return rating_stats(ratings.dropna(subset="rating")).select(
        "movie_id", "avg_rating", "rating_count"
    )


def with_rating_stats(
    movies: DataFrame, ratings: DataFrame | None, unrated: float = 0.0
) -> DataFrame:
    """Add ``avg_rating`` and ``rating_count``. If ``ratings`` is ``None``, every movie gets ``NEUTRAL_RATING``."""
    if ratings is None:
        return movies.withColumns(
            {"avg_rating": F.lit(NEUTRAL_RATING), "rating_count": F.lit(0).cast("long")}
        )
    return movies.join(rated_movies(ratings), "movie_id", "left").fillna(
        {"avg_rating": unrated, "rating_count": 0}
    )


def merge_partial_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge per-chunk means and counts.

    ``avg_rating`` weights all chunks equally; ``weighted_rating`` is the true mean of the ratings.
    """
    mean = F.col("chunk_mean")
    count = F.col("chunk_count")
    return partial_stats.groupBy("movie_id").agg(
        F.avg(mean).alias("avg_rating"),
        F.sum(count).alias("num_ratings"),
        F.try_divide(F.sum(mean * count), F.sum(F.when(mean.isNotNull(), count))).alias(
            "weighted_rating"
        ),
    )


def profile_dataset(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row with the catalog size and the count, density and range of the ratings."""
    rating_metrics = ratings.agg(
        F.count("*").alias("rating_rows"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return with_catalog_size(rating_metrics, movies).select(
        "movie_count",
        "rating_rows",
        "user_count",
        F.try_divide("rating_rows", "movie_count").alias("ratings_per_movie"),
        F.try_divide("rating_rows", "user_count").alias("ratings_per_user"),
        "min_rating",
        "max_rating",
    )


def with_catalog_size(metrics: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``movie_count``, the number of catalog rows."""
    return metrics.withColumn("movie_count", movies.agg(F.count("*")).scalar())
