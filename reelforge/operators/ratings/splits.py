"""Train/test splits of the ratings, and split quality checks.

Randomness comes from seeded hashes of the data rather than ``rand``, so a split is independent of
row order and partitioning, and deterministic across task retries.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.functions.numbers import percent
from reelforge.operators.core.joins import sparse_left_join
from reelforge.operators.core.ranking import with_row_number
from reelforge.operators.ratings.statistics import with_catalog_size
from reelforge.runtime import (
    materialize,
    materialize_and_measure,
    repartition_across_cluster,
)

TRAIN, TEST = "train", "test"

_BUCKET_BITS = 10
_COPIES_PER_RUN = 10_000
# Theta sketches keep the 2**14 smallest hashes, for a standard error of 0.8%.
_SKETCH_BITS = 14


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic, uniformly distributed 64-bit hash of the seed and the column values."""
    return F.xxhash64(F.lit(seed), *columns)


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, adding a leading ``side`` column."""
    return train.select(F.lit(TRAIN).alias("side"), "*").unionByName(
        test.select(F.lit(TEST).alias("side"), "*")
    )


def split_rows(
    ratings: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``side``, assigning a uniform sample of exactly ``ceil(n * test_fraction)`` rows to the test set.

    The test rows are those with the smallest hashes. A histogram of the hashes locates the bucket
    containing the cutoff, and only that bucket is sorted. The hashes also identify duplicate rows.
    Only duplicates are shuffled and numbered; unique rows skip that step.
    """
    _validate_fraction(test_fraction)
    bucket = F.shiftright("_draw", 64 - _BUCKET_BITS)
    with_copy_index = ratings.withColumn("_copy", F.lit(1).cast("long"))
    hash_column = {"_draw": seeded_hash(seed, *with_copy_index.columns)}
    hash_counts = with_copy_index.withColumns(hash_column).groupBy("_draw").count()
    hash_if_duplicate = F.when(F.col("count") > 1, F.col("_draw")).alias("_draw")
    histogram = materialize(
        hash_counts.select(bucket.alias("_bucket"), hash_if_duplicate)
        .groupBy("_bucket", "_draw")
        .count()
    )

    duplicate_hashes = histogram.select(
        "_draw", F.lit(True).alias("_is_repeated")
    ).dropna()
    flagged = sparse_left_join(
        with_copy_index.withColumns(hash_column), duplicate_hashes, "_draw"
    )
    duplicates = _number_duplicates(
        flagged.filter("_is_repeated").select(*ratings.columns)
    ).withColumns(hash_column)
    hashed = (
        flagged.filter("_is_repeated IS NULL")
        .select(*duplicates.columns)
        .union(duplicates)
    )
    counts = (
        histogram.filter("_draw IS NULL")
        .select("_bucket", "count")
        .union(duplicates.groupBy(bucket).count())
    )
    bucket_sizes = sorted(counts.groupBy("_bucket").sum("count").collect())

    cutoff = 0
    remaining = math.ceil(
        sum(size for _, size in bucket_sizes) * Fraction(str(test_fraction))
    )
    for bucket_id, size in bucket_sizes:
        if remaining <= size:
            cutoff = bucket_id
            break
        remaining -= size

    def with_side(df: DataFrame, is_test: Column) -> DataFrame:
        return df.select(
            *ratings.columns, F.when(is_test, TEST).otherwise(TRAIN).alias("side")
        )

    cutoff_rows = with_row_number(
        materialize(hashed.filter(bucket == cutoff)),
        ["_draw", *ratings.columns, "_copy"],
        "_place",
    )
    return with_side(hashed.filter(bucket != cutoff), bucket < cutoff).unionByName(
        with_side(cutoff_rows, F.col("_place") <= remaining)
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``_copy`` index that distinguishes exact duplicates, so that each gets its own hash.

    Duplicates are counted and then regenerated, because a window would put all copies of a row in one task.
    """
    counts, (max_copies,) = materialize_and_measure(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), F.max("_copies")
    )
    chunks = counts.withColumn("_first", F.lit(1))
    if (max_copies or 0) > _COPIES_PER_RUN:
        chunk_starts = F.explode(
            F.sequence(F.lit(1), "_copies", F.lit(_COPIES_PER_RUN))
        )
        chunks = materialize(
            repartition_across_cluster(
                counts.withColumn("_first", chunk_starts), *df.columns, "_first"
            )
        )
    chunk_end = F.least(F.col("_first") + _COPIES_PER_RUN - 1, "_copies")
    return chunks.select(
        *df.columns, F.explode(F.sequence("_first", chunk_end)).alias("_copy")
    )


def split_users(
    ratings: DataFrame, train_fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Add ``side`` by hashing ``user_id``, without a shuffle. A user's assignment is stable as new ratings arrive."""
    _validate_fraction(train_fraction)
    normalised_hash = F.shiftrightunsigned(seeded_hash(seed, "user_id"), 11) / 2.0**53
    return ratings.withColumn(
        "side", F.when(normalised_hash < train_fraction, TRAIN).otherwise(TEST)
    )


def select_split(df: DataFrame, side: str) -> DataFrame:
    """Filter to one split and drop the ``side`` column."""
    return df.filter(F.col("side") == side).drop("side")


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise JobError(f"A share must lie between 0 and 1, not {fraction}.")


def compute_split_quality(split_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row comparing the train and test sets: sizes, mean ratings, and user and movie overlap.

    A single pass aggregates the ratings both by user and by movie; all metrics derive from those aggregates.
    """
    side_filters = {side: F.col("side") == side for side in (TRAIN, TEST)}
    entity_stats = (
        split_ratings.select(
            "side",
            "rating",
            F.posexplode(F.array("user_id", "movie_id")).alias("kind", "id"),
        )
        .groupBy("kind", "id")
        .agg(
            *[
                F.count_if(in_split).alias(f"{side}_rows")
                for side, in_split in side_filters.items()
            ],
            *[
                F.count(F.when(in_split, F.col("rating"))).alias(f"{side}_rated")
                for side, in_split in side_filters.items()
            ],
            *[
                F.sum(F.when(in_split, F.col("rating"))).alias(f"{side}_stars")
                for side, in_split in side_filters.items()
            ],
        )
    )
    kinds = {"users": F.col("kind") == 0, "movies": F.col("kind") == 1}
    in_train = F.col("train_rows") > 0
    in_test = F.col("test_rows") > 0
    subsets = {TRAIN: in_train, TEST: in_test, "shared": in_train & in_test}

    def sum_over_movies(column: str) -> Column:
        return F.coalesce(F.sum(F.when(kinds["movies"], F.col(column))), F.lit(0))

    metrics = entity_stats.agg(
        *[
            sum_over_movies(f"{side}_rows").alias(f"{side}_rows")
            for side in side_filters
        ],
        *[
            F.try_divide(
                sum_over_movies(f"{side}_stars"), sum_over_movies(f"{side}_rated")
            ).alias(f"{side}_mean")
            for side in side_filters
        ],
        *[
            F.count_if(kinds[kind] & subsets[subset]).alias(f"{subset}_{kind}")
            for kind in kinds
            for subset in subsets
        ],
    )
    total_users = F.col("train_users") + F.col("test_users") - F.col("shared_users")
    return with_catalog_size(metrics, movies).select(
        "train_rows",
        "test_rows",
        percent("test_rows", F.col("train_rows") + F.col("test_rows")).alias(
            "test_pct"
        ),
        "train_mean",
        "test_mean",
        F.abs(F.col("train_mean") - F.col("test_mean")).alias("mean_gap"),
        "train_users",
        "test_users",
        "shared_users",
        percent("shared_users", total_users).alias("shared_users_pct"),
        "train_movies",
        "test_movies",
        "shared_movies",
        percent("shared_movies", "movie_count").alias("shared_movies_pct"),
    )


def estimate_split_cardinality(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users and movies, per split and overall, without shuffling any ids."""
    id_columns = {"approx_users": "user_id", "approx_movies": "movie_id"}

    def build_sketches(ratings: DataFrame) -> DataFrame:
        return ratings.agg(
            F.count("*").alias("rating_rows"),
            *[
                F.theta_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in id_columns.items()
            ],
        )

    return (
        union_splits(build_sketches(train), build_sketches(test))
        .rollup("side")
        .agg(
            F.sum("rating_rows").alias("rating_rows"),
            *[
                F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
                    name
                )
                for name in id_columns
            ],
        )
        .fillna({"side": "all"})
    )
