"""Jobs that cluster the catalog and project it to two dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelforge.functions.lists import join_items
from reelforge.operators.learning import clustering, spaces
from reelforge.operators.learning.neighbourhood_map import (
    BLOCK_MOVIES,
    with_map_positions,
)
from reelforge.operators.learning.projection import PrincipalAxes, sample_map_movies
from reelforge.operators.ratings.statistics import with_rating_stats
from reelforge.runtime import materialize, run_concurrently, work_folder
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders


def _clustering_space(spark: SparkSession, data_dir: Folders) -> spaces.FeatureSpace:
    data = Dataset(spark, data_dir)
    catalog = spaces.build_catalog_features(
        data.movies, data.optional("enriched_movies"), data.optional("ratings")
    )
    return spaces.build_clustering_space(catalog)


def _projection_space(spark: SparkSession, data_dir: Folders) -> spaces.FeatureSpace:
    data = Dataset(spark, data_dir)
    return spaces.build_projection_space(data.enriched, data.optional("ratings"))


def clustering_features(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List every catalog movie's clustering features, raw and scaled to [0, 1], omitting genre flags that are 0.

    Scaling prevents year and runtime from dominating the genre flags. Missing years and runtimes are
    imputed with the median.
    """
    return _clustering_space(spark, data_dir).entries()


def cluster_catalog(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    clusters: int = 8,
    starts: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Cluster the full catalog, and project each movie to two dimensions with PCA.

    Writes ``clustered_movies.csv``, and each cluster's profile to ``cluster_report.json``. Constant
    defaults are used if the ratings or the enriched catalog are missing.
    """
    folder = output_dir or work_folder(spark, "clusters")
    space = _clustering_space(spark, data_dir)
    clustered, pca = run_concurrently(
        spark,
        partial(clustering.with_clusters, space, clusters, starts, seed),
        partial(PrincipalAxes.fit, space),
    )
    projected = materialize(pca.project(clustered).drop("raw", "scaled"))
    csv_df = projected.withColumn("all_genres", join_items("all_genres"))
    _, profiles = run_concurrently(
        spark,
        partial(
            files.write_csv, csv_df, files.join_path(folder, "clustered_movies.csv")
        ),
        partial(files.report_rows, clustering.build_cluster_profiles(projected)),
    )
    files.write_report(
        spark,
        folder,
        "cluster_report",
        sorted(profiles, key=lambda profile: profile["cluster_id"]),
    )
    return projected.select("movie_id", "cluster_id", "pca_1", "pca_2")


def projection_features(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List every enriched movie's rating, popularity, runtime, year and genre features, raw and as z-scores.

    These are the inputs to the 2D projection. Only common genres are included, and missing ratings
    default to 3.0.
    """
    return (
        _projection_space(spark, data_dir)
        .entries()
        .drop("family")
        .withColumnRenamed("scaled_value", "z_score")
    )


def project_catalog(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Project every enriched movie onto the first two principal components.

    Writes each component's explained variance ratio to ``projection_report.json``. Requires the enriched
    catalog; without ratings, every movie has rating 3.0 and count 0.
    """
    space = _projection_space(spark, data_dir)
    pca = PrincipalAxes.fit(space)
    folder = output_dir or work_folder(spark, "projection")
    files.write_report(
        spark, folder, "projection_report", {"variance_shares": pca.variance_shares}
    )
    return pca.project(space.with_vectors()).select(
        "movie_id", "avg_rating", "rating_count", "pca_1", "pca_2"
    )


def principal_axes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each principal component's explained variance ratio and feature loadings."""
    return PrincipalAxes.fit(_projection_space(spark, data_dir)).table(spark)


def map_movie_neighbourhoods(
    spark: SparkSession,
    data_dir: Folders,
    perplexity: float = 30.0,
    iterations: int = 300,
    seed: int = 42,
    block_movies: int = BLOCK_MOVIES,
) -> DataFrame:
    """Embed every enriched movie with t-SNE, which preserves local structure that a linear projection cannot.

    Uses the features from ``projection_features``. The embedding is fitted on all movies, with each task
    updating ``block_movies`` of them. Without ratings, every movie has rating 3.0 and count 0.
    """
    embedded = with_map_positions(
        _projection_space(spark, data_dir), perplexity, iterations, seed, block_movies
    )
    return embedded.select("movie_id", "avg_rating", "rating_count", "map_x", "map_y")


def popular_plus_random_sample(
    spark: SparkSession, data_dir: Folders, size: int = 3000, seed: int = 42
) -> DataFrame:
    """Sample enriched movies for plotting: half the most-rated, half at random from the rest.

    The popular half provides familiar reference points, and the random half shows the overall distribution.
    A catalog of at most ``size`` movies is returned in full.
    """
    data = Dataset(spark, data_dir)
    return sample_map_movies(
        with_rating_stats(data.enriched, data.ratings).select(
            "movie_id", "rating_count"
        ),
        size,
        seed,
    )
