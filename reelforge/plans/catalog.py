"""Jobs that parse, clean and summarise the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.lists import join_items, token_set, tokens
from reelforge.operators.catalog import cleaning, vocabulary
from reelforge.operators.learning.training_data import CLASSIFIER_STARS, REGRESSOR_STARS
from reelforge.operators.ratings.statistics import with_rating_stats
from reelforge.runtime import work_folder
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders
from reelforge.sources.schemas import REPAIRED_MOVIES


def parse_catalog_titles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Extract the release year, clean title and genre list from the catalog, imputing missing years with the median.

    The year is the title's first four digits in parentheses, and the clean title is the text before
    it. ``release_year`` keeps its nulls, while ``filled_year`` is imputed for use as a feature.
    """
    return cleaning.parse_titles(Dataset(spark, data_dir).movies)


def clean_enriched_catalog(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Clean each enriched movie's runtime and cast, and merge its catalog and provider genres.

    A missing runtime defaults to 95 minutes, while 0 is preserved. ``cast_size`` counts valid names and
    ``raw_cast_size`` all raw tokens, so a mismatch indicates dirty cast data.
    """
    return cleaning.clean_enriched(Dataset(spark, data_dir).enriched)


def catalog_with_optional_sources(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the catalog as downstream jobs see it with all inputs, without ratings, and without enrichment.

    Clustering can run before either input exists. The three ``run_mode`` views show the defaults
    used in that case: rating 3.0 and no votes, or 90 minutes and no cast.
    """
    dataset = Dataset(spark, data_dir)
    enriched = dataset.optional("enriched_movies")
    ratings = dataset.optional("ratings")
    modes = {
        "full": (enriched, ratings),
        "no_ratings": (enriched, None),
        "no_enrichment": (None, ratings),
    }
    columns = [
        "movie_id",
        "avg_rating",
        "rating_count",
        "runtime",
        "cast_size",
        "is_enriched",
    ]
    views = [
        with_rating_stats(
            cleaning.with_enrichment(dataset.movies, mode_enriched), mode_ratings
        ).select(F.lit(mode).alias("run_mode"), *columns)
        for mode, (mode_enriched, mode_ratings) in modes.items()
    ]
    return reduce(DataFrame.unionByName, views)


def repair_enriched_catalog(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the enriched catalog with release year, mean rating and rating count, and validate the file.

    Overwrites the working copy ``enriched_movies.csv``, then reads it back and returns it.
    """
    dataset = Dataset(spark, data_dir)
    path = files.join_path(
        output_dir or work_folder(spark, "repair"), "enriched_movies.csv"
    )
    files.write_csv(cleaning.repair_enriched(dataset.enriched, dataset.ratings), path)
    files.require_columns(
        files.read_column_names(spark, path),
        ["release_year", "avg_rating"],
        "The rewritten catalog",
    )
    return files.read_csv(spark, path, REPAIRED_MOVIES)


def top_actors(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank the most frequent actors, which the models use as features.

    The regressor has a binary feature for each of the top 1,000, and the classifier for those
    flagged ``in_classifier``.
    """
    actors = vocabulary.get_top_actors(
        Dataset(spark, data_dir).enriched, tokens("cast_names"), REGRESSOR_STARS
    )
    return actors.withColumn("in_classifier", F.col("actor_rank") <= CLASSIFIER_STARS)


def top_genres(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank the 20 most frequent genres across both sources, and flag those frequent enough to be features.

    A genre is flagged ``kept`` for the movie map if at least 100 movies have it. Synonyms are not merged.
    """
    return vocabulary.get_top_genres(
        Dataset(spark, data_dir).enriched, token_set("genres", "provider_genres")
    )


def reconcile_genres(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Map each enriched movie's provider genres onto the genres that the models are trained with.

    The provider uses out-of-vocabulary labels, which a model would ignore. A known genre matches if it contains,
    or is contained in, one of them, so ``Action & Adventure`` maps to both ``Action`` and ``Adventure``.
    """
    dataset = Dataset(spark, data_dir)
    rated_movie_ids = (
        dataset.ratings.dropna(subset="rating").select("movie_id").distinct()
    )
    known_genres = vocabulary.get_distinct_genres(
        dataset.enriched.join(rated_movie_ids, "movie_id"), tokens("genres")
    )
    reconciled = vocabulary.match_known_genres(
        dataset.enriched, "movie_id", tokens("provider_genres"), known_genres
    )
    return reconciled.withColumn("model_genres", join_items("model_genres"))
