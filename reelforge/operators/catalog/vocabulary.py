"""Feature vocabularies of frequent genres and actors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.operators.core.joins import lookup_join
from reelforge.operators.core.ranking import top_overall
from reelforge.operators.search.substring import find_substring_matches
from reelforge.runtime import materialize_all, run_concurrently
from reelforge.settings import MODEL_GENRES


def get_top_actors(movies: DataFrame, cast: Column | str, k: int) -> DataFrame:
    """Return the ``k`` most frequent names in the ``cast`` arrays as ``actor_rank``, ``actor`` and ``appearances``."""
    counts = (
        movies.select(F.explode(cast).alias("actor"))
        .groupBy("actor")
        .agg(F.count("*").alias("appearances"))
    )
    return top_overall(counts, [F.desc("appearances"), "actor"], k, "actor_rank")


def get_top_genres(
    movies: DataFrame, genres: Column | str, k: int = 20, min_movies: int = 100
) -> DataFrame:
    """Return the ``k`` most frequent genres, flagged as ``kept`` if they appear in at least ``min_movies`` movies."""
    counts = (
        movies.select(F.explode(genres).alias("genre"))
        .groupBy("genre")
        .agg(F.count("*").alias("movie_count"))
    )
    top_genres = top_overall(counts, [F.desc("movie_count"), "genre"], k, "genre_rank")
    return top_genres.withColumn("kept", F.col("movie_count") >= min_movies)


def get_distinct_genres(movies: DataFrame, genres: Column | str) -> DataFrame:
    """Return one row per distinct ``genre`` in the ``genres`` arrays."""
    return movies.select(F.explode(genres).alias("genre")).distinct()


def model_genres(genres: DataFrame) -> list[Row]:
    """Collect a model's vocabulary (one row per genre) in sorted order. Raise if it exceeds ``MODEL_GENRES`` rows."""
    max_genres = MODEL_GENRES.of(genres.sparkSession)
    rows = genres.orderBy("genre").limit(max_genres + 1).collect()
    if len(rows) > max_genres:
        raise JobError(
            f"The movies have more than {max_genres} genres. Clean their lists, or raise {MODEL_GENRES.key}."
        )
    return rows


def match_known_genres(
    df: DataFrame, key: str, input_genres: Column, vocabulary: DataFrame
) -> DataFrame:
    """Return each ``key`` with ``model_genres``, the sorted ``vocabulary`` genres matching its ``input_genres``.

    Two names match if either contains the other. Distinct input names are matched to the vocabulary with
    a substring join, so both sides can be any size.
    """
    names = df.select(
        key, F.explode_outer(F.array_distinct(input_genres)).alias("name")
    )
    distinct_names, vocabulary = materialize_all(
        names.select("name").dropna().distinct(), vocabulary
    )

    def join_on_substring(substrings: DataFrame, targets: DataFrame) -> DataFrame:
        texts = targets.toDF("text").withColumn("movie_id", F.xxhash64("text"))
        matches = find_substring_matches(substrings.toDF("query_key"), texts)
        return matches.select("query_key", "text").toDF(
            *substrings.columns, *targets.columns
        )

    jobs = partial(join_on_substring, vocabulary, distinct_names), partial(
        join_on_substring, distinct_names, vocabulary
    )
    genres_in_names, names_in_genres = run_concurrently(df.sparkSession, *jobs)
    matched_genres = lookup_join(
        names, genres_in_names.unionByName(names_in_genres), "name", "left"
    )
    return matched_genres.groupBy(key).agg(
        F.sort_array(F.collect_set("genre")).alias("model_genres")
    )
