"""Jobs that expose the model features and evaluate the cast target encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.learning import cast_encoding
from reelforge.operators.learning.features import (
    prepare_catalog_films,
    prepare_request_films,
)
from reelforge.operators.learning.training_data import (
    TrainingData,
    Vocabulary,
    compute_split_stats,
)
from reelforge.operators.ratings.statistics import rated_movies
from reelforge.runtime import work_folder
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders


def _load_training_data(spark: SparkSession, data_dir: Folders) -> TrainingData:
    data = Dataset(spark, data_dir)
    return TrainingData.prepare(data.enriched, data.ratings, data.holdout)


def classifier_features(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the hit classifier's features per training movie: four numeric features, genre flags and star actor flags.

    Returns the model input in a queryable long format, omitting flags that are 0.
    """
    data = Dataset(spark, data_dir)
    training = TrainingData.prepare(data.enriched, data.ratings)
    return training.listing(Vocabulary.classifier_layout).named_entries(
        training.train_cases(), "movie_id"
    )


def regressor_features(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the regressor's features and target for the train and test movies, using the training feature layout.

    Genres that appear only in the test split are dropped to prevent data leakage.
    Flags that are 0 are omitted.
    """
    training = _load_training_data(spark, data_dir)
    entries = training.listing(Vocabulary.regressor_layout).entries(
        training.cases(), "side", "movie_id", "avg_rating"
    )
    return entries.withColumn("target_rating", F.col("avg_rating")).drop(
        "avg_rating", "family"
    )


def request_features(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the features of every prediction request, using the classifier's training feature layout.

    Missing numeric values are filled with defaults, and out-of-vocabulary names are ignored. Requests
    are not validated here, so the output shows the model input for all of them.
    """
    data = Dataset(spark, data_dir)
    listing = TrainingData.prepare(data.enriched, data.ratings).listing(
        Vocabulary.classifier_layout
    )
    return listing.named_entries(
        prepare_request_films(data.scoring_requests), "request_id"
    )


def title_lookup_table(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Build the title lookup table that ships with the models, flagging the most-rated row of each title.

    A movie has one row per split in which it is rated. Searches use the ``preferred`` rows to
    deduplicate titles.
    """
    return _load_training_data(spark, data_dir).title_lookup()


def actor_scores(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Score every actor by the mean rating of their training movies.

    The mean is unweighted and unsmoothed, so use ``movie_count`` to judge a score's reliability.
    """
    data = Dataset(spark, data_dir)
    return cast_encoding.compute_actor_scores(
        prepare_catalog_films(data.enriched).join(
            rated_movies(data.ratings), "movie_id"
        )
    )


def cast_rating_potential(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Target-encode the cast of each train and test movie as the mean training score of its actors.

    This replaces per-actor flags with one numeric feature. A cast with no scored actors falls back to
    the mean of all training movies. Test ratings never affect a score.
    """
    data = Dataset(spark, data_dir)
    examples = prepare_catalog_films(data.enriched).join(
        compute_split_stats(data.ratings, data.holdout), "movie_id"
    )
    return cast_encoding.with_cast_potential(
        examples.select("side", "movie_id", "avg_rating", "cast_list")
    )


def cast_encoding_diagnostics(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Check the cast encoding for collapse and leakage, and write the metrics to ``cast_encoding_report.csv``.

    The encoding has collapsed if nearly all movies fall back to the global mean. A much higher
    correlation with the rating on the train split than on the test split indicates target leakage.
    """
    metrics = cast_encoding.compute_encoding_diagnostics(
        cast_rating_potential(spark, data_dir)
    )
    path = files.join_path(
        output_dir or work_folder(spark, "encoding"), "cast_encoding_report.csv"
    )
    return files.write_csv(metrics, path)


def linear_baselines(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Regress rating on the cast encoding, with and without year, and write both fits to ``linear_baselines.csv``.

    Their test error is the baseline for the boosted rating model.
    """
    examples = (
        _load_training_data(spark, data_dir)
        .cases()
        .select("side", "movie_id", "avg_rating", "year", "cast_list")
    )
    baselines = cast_encoding.fit_linear_baselines(
        cast_encoding.with_cast_potential(examples)
    )
    return files.write_csv(
        baselines,
        files.join_path(
            output_dir or work_folder(spark, "baselines"), "linear_baselines.csv"
        ),
    )
