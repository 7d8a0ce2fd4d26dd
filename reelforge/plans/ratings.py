"""Jobs that summarise, split and label the ratings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.operators.ratings import labels, splits, statistics
from reelforge.operators.ratings.splits import TEST, TRAIN
from reelforge.runtime import materialize, run_concurrently, work_folder
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders, write_table_group
from reelforge.sources.schemas import RATING_CHUNKS


def dataset_profile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarise the size of the catalog and the size, density and range of its ratings.

    Counts include duplicates and null ratings, so they can be reconciled against the
    source files.
    """
    data = Dataset(spark, data_dir)
    return statistics.profile_dataset(data.movies, data.ratings)


def movie_rating_stats(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute each movie's popularity and the count, mean and standard deviation of its ratings.

    ``popularity`` counts all of a movie's rows, while the other statistics exclude null ratings. Uses
    the sample standard deviation, or 0 for fewer than two ratings.
    """
    return statistics.rating_stats(Dataset(spark, data_dir).ratings)


def merge_chunk_stats(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Merge per-chunk rating statistics into ``movie_stats.csv``, with one row per movie.

    Reads the ``rating_chunks`` table or, given a ``pattern`` such as ``stats_*.csv``, all
    matching CSV files of movie id, mean and count.
    """
    data = Dataset(spark, data_dir)
    chunks = (
        files.read_csv(spark, data.path(pattern, [""]), RATING_CHUNKS)
        if pattern
        else data.table("rating_chunks")
    )
    path = files.join_path(
        output_dir or work_folder(spark, "chunks"), "movie_stats.csv"
    )
    return files.write_csv(statistics.merge_partial_stats(chunks), path)


def split_dataset(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Randomly split the ratings into train and test sets in exact proportions, and write them for downstream jobs.

    Writes the tables ``ratings`` (train) and ``holdout_ratings`` (test) as CSV in one pass, along with a
    catalog copy in ``movies.csv`` and ``split_report.json``. Returns the ratings with their ``side``.
    Both the split metrics and the result are based on the written files.
    """
    data = Dataset(spark, data_dir)
    folder = output_dir or work_folder(spark, "split")
    if data.reads_from(folder):
        raise JobError(
            "The split must go to a folder of its own, or it would replace its input."
        )
    movies, ratings = data.movies, data.ratings

    def write_splits() -> DataFrame:
        tables = {TRAIN: "ratings", TEST: "holdout_ratings"}
        return splits.union_splits(
            *write_table_group(
                splits.split_rows(ratings, test_share, seed), "side", tables, folder
            )
        )

    split_ratings, profile, _ = run_concurrently(
        spark,
        write_splits,
        partial(files.report_rows, statistics.profile_dataset(movies, ratings)),
        partial(files.write_csv, movies, files.join_path(folder, "movies.csv")),
    )
    quality = files.report_rows(splits.compute_split_quality(split_ratings, movies))
    files.write_report(
        spark, folder, "split_report", {"input": profile[0], "sides": quality[0]}
    )
    return split_ratings


def split_by_user(
    spark: SparkSession, data_dir: Folders, train_share: float = 0.8, seed: int = 42
) -> DataFrame:
    """Split the ratings so that all of a user's rows are in the same split.

    Models are then evaluated on unseen users. The assignment depends only on the user id and
    the seed, so it stays stable as new ratings arrive.
    """
    return splits.split_users(Dataset(spark, data_dir).ratings, train_share, seed)


def split_quality_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare the train and test ratings by size, mean rating, and user and movie overlap.

    A gap between the means, or low overlap, indicates that the test split is not representative of the
    train split.
    """
    data = Dataset(spark, data_dir)
    return splits.compute_split_quality(
        splits.union_splits(data.ratings, data.holdout), data.movies
    )


def approx_split_audience(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate distinct user and movie counts per split and overall, as a cheap check for large datasets.

    Row counts are exact. The estimates have a standard error of about 1%.
    """
    data = Dataset(spark, data_dir)
    return splits.estimate_split_cardinality(data.ratings, data.holdout)


def approx_hit_thresholds(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the medians of the per-movie mean rating and rating count without a global sort.

    Each estimate has a relative rank error of at most 0.001.
    """
    return labels.estimate_thresholds(
        statistics.rated_movies(Dataset(spark, data_dir).ratings)
    )


def _stats_and_thresholds(ratings: DataFrame) -> tuple[DataFrame, labels.Thresholds]:
    stats = materialize(statistics.rated_movies(ratings))
    return stats, labels.hit_thresholds(stats)


def hit_labels(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Label the enriched movies in both splits as hit or flop, using the training medians as thresholds.

    A movie is a hit if its mean rating and rating count are both at or above the median. Both splits use
    the same two thresholds, which are included in every row.
    """
    data = Dataset(spark, data_dir)
    train_stats, thresholds = _stats_and_thresholds(data.ratings)
    split_stats = splits.union_splits(
        train_stats, statistics.rated_movies(data.holdout)
    )
    enriched_stats = split_stats.join(data.enriched.select("movie_id"), "movie_id")
    return labels.label_hits(
        enriched_stats.select("side", *train_stats.columns, *thresholds.columns()),
        thresholds,
    )


def hit_class_balance(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count hits and flops per split, showing how the training thresholds skew the test class balance.

    Movies have fewer ratings in the smaller test split, so fewer reach the training count threshold. The
    test split is therefore reported twice: with the training thresholds and with its own.
    """
    data = Dataset(spark, data_dir)
    (train_stats, train_thresholds), (test_stats, test_thresholds) = run_concurrently(
        spark,
        *[
            partial(_stats_and_thresholds, ratings)
            for ratings in (data.ratings, data.holdout)
        ],
    )
    stats = {TRAIN: train_stats, TEST: test_stats}
    thresholds = {TRAIN: train_thresholds, TEST: test_thresholds}
    enriched_ids = data.enriched.select("movie_id")

    def compute_balance(split: str, threshold_split: str) -> DataFrame:
        metrics = labels.class_balance(
            labels.label_hits(
                stats[split].join(enriched_ids, "movie_id"), thresholds[threshold_split]
            )
        )
        return metrics.select(
            F.lit(split).alias("side"),
            F.lit(threshold_split).alias("thresholds_from"),
            "*",
        )

    return (
        compute_balance(TRAIN, TRAIN)
        .union(compute_balance(TEST, TRAIN))
        .union(compute_balance(TEST, TEST))
    )
