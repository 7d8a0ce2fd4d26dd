"""K-means segments of the catalog, and what each segment is like."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.functions.lists import join_items_by_rank
from reelforge.operators.core.ranking import top_per_group
from reelforge.operators.learning.features import FEATURES_COL
from reelforge.operators.learning.spaces import FeatureSpace
from reelforge.runtime import (
    repartition_deterministically,
    materialize,
    run_concurrently,
)

MAX_ITERATIONS = 300
# The runs share the cluster and launch a job per iteration, so each is best kept to few tasks.
_MOVIES_PER_PARTITION = 100_000


def with_clusters(
    space: FeatureSpace, clusters: int = 8, starts: int = 10, seed: int = 42
) -> DataFrame:
    """The space ``with_vectors`` and ``cluster_id``, from the tightest of several k-means runs made side by side."""
    if not space.dimensions:
        return space.movies.withColumn("cluster_id", F.lit(0))
    movies = space.with_vectors()
    partitions = math.ceil(space.size / _MOVIES_PER_PARTITION)
    vectors = materialize(
        repartition_deterministically(movies, "movie_id", partitions).select(
            FEATURES_COL
        )
    )
    runs = [
        KMeans(
            k=clusters,
            seed=seed + start,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster_id",
        )
        for start in range(starts)
    ]
    models = run_concurrently(
        movies.sparkSession, *[partial(run.fit, vectors) for run in runs]
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(movies)


def build_cluster_profiles(clustered: DataFrame, examples: int = 4) -> DataFrame:
    """Per ``cluster_id``: size, mean rating and runtime, the commonest genre and the most-rated titles."""
    figures = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("movie_count"),
        F.avg("avg_rating").alias("avg_rating"),
        F.avg("runtime").alias("avg_runtime"),
    )
    genre_counts = (
        clustered.withColumn("top_genre", F.explode("all_genres"))
        .groupBy("cluster_id", "top_genre")
        .count()
    )
    top_genres = top_per_group(
        genre_counts, ["cluster_id"], [F.desc("count"), "top_genre"], 1
    ).drop("count")
    most_rated = [F.desc("rating_count"), "movie_id"]
    titles = (
        top_per_group(
            clustered.dropna(subset="title"),
            ["cluster_id"],
            most_rated,
            examples,
            "place",
        )
        .groupBy("cluster_id")
        .agg(join_items_by_rank("title", "place").alias("examples"))
    )
    return (
        figures.join(top_genres, "cluster_id", "left")
        .join(titles, "cluster_id", "left")
        .fillna({"examples": ""})
    )
