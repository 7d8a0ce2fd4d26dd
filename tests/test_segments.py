"""Tests for clustering, PCA and map sampling, checked against NumPy reference results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelforge.errors import JobError, MissingInputError
from reelforge.operators.core.parcels import deserialise_blobs
from reelforge.operators.learning import vector_cells
from reelforge.operators.learning.clustering import build_cluster_profiles
from reelforge.operators.learning.map_descent import Mesh, Repulsion
from reelforge.operators.learning.neighbourhood_map import compute_mesh_masses
from reelforge.operators.learning.projection import sample_map_movies
from reelforge.operators.learning.spaces import build_projection_space
from reelforge.operators.learning.vector_cells import (
    find_nearest_neighbours,
    squared_distances,
)
from reelforge.plans import segments
from reelforge.plans.definitions import sql_definitions
from reelforge.runtime import local_table, materialize
from reelforge.settings import MODEL_GENRES
from reelforge.sources.dataset import Dataset
from reelforge.sources.indexes import BucketedTable
from tests.support import (
    LARGE_TABLE_CONFIG,
    assert_rows,
    read_report,
    recorded_plans,
    get_sample_data_dir,
    session_settings,
    run_duckdb_query,
    write_tables,
)


def build_feature_matrix(job_name: str, value_col: str, data_dir: str) -> pd.DataFrame:
    feature_values = run_duckdb_query(sql_definitions()[job_name], data_dir)
    return feature_values.pivot(
        index="movie_id", columns="feature", values=value_col
    ).fillna(0)


def compute_principal_components(
    features: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(features.cov())
    axes = axes[:, [-1, -2]]
    return (
        axes * np.sign(axes[np.abs(axes).argmax(0), [0, 1]]),
        variances[[-1, -2]] / variances.sum(),
    )


def test_clusters_are_compact_and_projected_onto_principal_axes(
    spark, sample_dir, tmp_path
):
    features = build_feature_matrix("clustering_features", "scaled_value", sample_dir)
    result = (
        segments.cluster_catalog(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("movie_id")
        .sort_index()
    )
    centroids = features.groupby(result.cluster_id).mean()
    assert centroids.index.tolist() == list(range(8))

    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(2)
    assigned_distances = distances[np.arange(len(features)), result.cluster_id]
    centred = features - features.mean()
    assert (assigned_distances <= distances.min(1) + 1e-9).mean() >= 0.98
    assert assigned_distances.sum() <= 0.65 * (centred.to_numpy() ** 2).sum()
    np.testing.assert_allclose(
        result[["pca_1", "pca_2"]],
        centred @ compute_principal_components(features)[0],
        atol=1e-8,
    )

    cluster_sizes = [
        profile["movie_count"] for profile in read_report(tmp_path, "cluster_report")
    ]
    assert cluster_sizes == result.groupby("cluster_id").size().tolist()
    assert sum(
        len(pd.read_csv(part))
        for part in (tmp_path / "clustered_movies.csv").glob("*.csv")
    ) == len(features)


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_unenriched_catalog_with_few_distinct_movies_has_one_cluster_for_each(
    spark, tmp_path, distinct
):
    years = [1990 + offset for offset in range(distinct)] + [1990] * 200
    data_dir = write_tables(
        tmp_path, movies=[(i, f"A ({year})", "Drama") for i, year in enumerate(years)]
    )
    assignments = segments.cluster_catalog(spark, data_dir, starts=2).collect()
    assert (
        len({(years[row.movie_id], row.cluster_id) for row in assignments}) == distinct
    )
    assert {row.cluster_id for row in assignments} == set(range(distinct))


def test_pca_projection_and_loadings_match_eigendecomposition(
    spark, sample_dir, tmp_path
):
    features = build_feature_matrix("projection_features", "z_score", sample_dir)
    axes, variance_ratios = compute_principal_components(features)

    projection = (
        segments.project_catalog(spark, sample_dir, str(tmp_path))
        .toPandas()
        .sort_values("movie_id")
    )
    np.testing.assert_allclose(
        projection[["pca_1", "pca_2"]], features @ axes, atol=1e-8
    )
    assert read_report(tmp_path, "projection_report")[
        "variance_shares"
    ] == pytest.approx(variance_ratios)

    loadings = segments.principal_axes(spark, sample_dir).toPandas()
    np.testing.assert_allclose(
        loadings.pivot(index="feature", columns="component", values="loading"),
        axes,
        atol=1e-8,
    )


def test_projection_requires_enriched_movies_but_not_ratings(spark, tmp_path):
    with pytest.raises(MissingInputError, match="enriched_movies"):
        segments.project_catalog(spark, tmp_path)
    data_dir = write_tables(
        tmp_path, enriched_movies=[(1, "A (1990)"), (2, "B (2000)")]
    )
    assert_rows(
        segments.project_catalog(spark, data_dir),
        [(1, 3.0, 0, -1.0, 0.0), (2, 3.0, 0, 1.0, 0.0)],
    )


@pytest.mark.parametrize("block_movies", [2000, 500, 200])
def test_embedding_neighbours_are_close_in_feature_space(
    spark, sample_dir, block_movies
):
    def compute_distances(vectors: np.ndarray) -> np.ndarray:
        squared_norms = (vectors**2).sum(1)
        return (
            squared_norms[:, None]
            + squared_norms
            - 2 * vectors @ vectors.T
            + np.diag([np.inf] * len(vectors))
        )

    feature_distances = compute_distances(
        build_feature_matrix("projection_features", "z_score", sample_dir).to_numpy()
    )
    embedding = (
        segments.map_movie_neighbourhoods(spark, sample_dir, block_movies=block_movies)
        .toPandas()
        .sort_values("movie_id")
    )
    assert len(embedding) == len(feature_distances) and np.isfinite(
        embedding[["map_x", "map_y"]]
    ).all(axis=None)
    neighbours = np.argsort(
        compute_distances(embedding[["map_x", "map_y"]].to_numpy()), stable=True
    )[:, :10]
    thresholds = np.sort(feature_distances)[:, [len(feature_distances) // 20 - 1]]
    assert (
        np.take_along_axis(feature_distances, neighbours, 1) <= thresholds
    ).mean() >= 0.9


@pytest.mark.parametrize("size", [0, 1, 2, 5])
def test_embedding_is_finite_for_tiny_catalog(spark, tmp_path, size):
    data_dir = write_tables(
        tmp_path, enriched_movies=[(i, f"A ({1990 + i**2})") for i in range(size)]
    )
    embedding = segments.map_movie_neighbourhoods(spark, data_dir).toPandas()
    assert (
        len(embedding) == size
        and np.isfinite(embedding[["map_x", "map_y"]].to_numpy(float)).all()
    )


def test_embedding_is_plan_independent_and_identical_movies_share_coordinates(
    spark, tmp_path
):
    movies = [(i, f"A ({1950 + i % 12})", None, 80.0 + i % 4) for i in range(40)]
    data_dir = write_tables(tmp_path, enriched_movies=movies)
    embeddings = []
    for config in ({}, LARGE_TABLE_CONFIG):
        with session_settings(spark, config):
            embeddings.append(
                sorted(
                    segments.map_movie_neighbourhoods(
                        spark, data_dir, 3, 60, block_movies=5
                    ).collect()
                )
            )
    assert embeddings[0] == embeddings[1] and len(embeddings[0]) == 40
    assert (
        len({row[3:] for row in embeddings[0]})
        == len({(row.movie_id % 12, row[3:]) for row in embeddings[0]})
        == 12
    )


def test_mesh_repulsion_approximates_exact_pairwise_forces(spark):
    rng = np.random.default_rng(3)
    mesh = Mesh(-10 - 10j, 0.16)
    points = rng.uniform(-8, 8, (500, 2))
    masses = compute_mesh_masses(local_table(spark, points, "x double, y double"), mesh)
    positions = points @ [1, 1j]
    repulsion = Repulsion(mesh, masses, positions[:100])

    positions[:100] += 1 - 0.5j
    displacements = positions[:, None] - positions
    similarities = 1 / (1 + np.abs(displacements) ** 2)
    exact_forces = (displacements * similarities**2).mean(1)[:100] / similarities.mean()
    assert (
        np.abs(repulsion.at(positions[:100]) - exact_forces).max()
        < 0.05 * np.abs(exact_forces).max()
    )


def test_exceeding_genre_limit_raises_job_error(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, movies=[(i, "A (1990)", f"Genre {i}") for i in range(4)]
    )
    with session_settings(spark, {MODEL_GENRES.key: 3}), pytest.raises(
        JobError, match=MODEL_GENRES.key
    ):
        segments.cluster_catalog(spark, data_dir)


def test_profiles_break_ties_by_name_and_id(spark):
    rows = [
        (0, 2, "B", 4.0, 5, 80.0, ["Y", "X"]),
        (0, 1, "A", 2.0, 5, 100.0, []),
        (1, 3, None, 0.0, 0, 90.0, []),
    ]
    columns = [
        "cluster_id",
        "movie_id",
        "title",
        "avg_rating",
        "rating_count",
        "runtime",
        "all_genres",
    ]
    profiles_df = build_cluster_profiles(spark.createDataFrame(rows, columns))
    assert_rows(
        profiles_df, [(0, 2, 3.0, 90.0, "X", "A|B"), (1, 1, 0.0, 90.0, None, "")]
    )


def test_sample_includes_all_movies_of_small_catalog(spark, odd_dir):
    sample = segments.popular_plus_random_sample(spark, odd_dir).toPandas()
    assert set(sample.stratum) == {"all"}
    assert len(sample) == len(
        run_duckdb_query("SELECT DISTINCT movie_id FROM enriched_movies", odd_dir)
    )


def test_large_catalog_sample_is_half_popular_and_half_uniform_random(spark):
    movies_df = spark.range(10_000).select(
        F.col("id").alias("movie_id"), F.col("id").alias("rating_count")
    )
    sample = sample_map_movies(movies_df).toPandas()
    popular_ids, random_ids = (
        sample.movie_id[sample.stratum == stratum] for stratum in ("popular", "random")
    )
    assert sorted(popular_ids) == list(range(8500, 10_000))
    assert random_ids.nunique() == len(random_ids) == 1500 and random_ids.max() < 8500
    assert 0.42 <= (random_ids < 4250).mean() <= 0.58
    assert_rows(
        sample_map_movies(movies_df.repartition(3)), sample.itertuples(index=False)
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark):
    dataset = Dataset(spark, get_sample_data_dir("sf0.1"))
    k = 91
    movies_df = build_projection_space(dataset.enriched, dataset.ratings).movies
    points_df = materialize(movies_df.selectExpr("movie_id AS point", "scaled"))
    points = points_df.toPandas()
    neighbours = (
        find_nearest_neighbours(points_df, k).where("point % 20 = 0").toPandas()
    )
    vectors = np.stack(points.scaled)
    queries = points[points.point % 20 == 0]
    kth_distances = np.sort(squared_distances(vectors[queries.index], vectors))[:, k]
    in_top_k = (
        neighbours.distance
        <= neighbours.point.map(dict(zip(queries.point, kth_distances, strict=True)))
        + 1e-8
    )
    assert in_top_k.sum() >= 0.9 * k * len(queries)


def test_radius_pruning_reduces_candidates_without_losing_neighbours(
    spark, monkeypatch
):
    vectors = np.random.default_rng(8).random((900, 2))
    k = 5
    candidate_counts = []
    by_tile = vector_cells.by_tile

    def by_tile_spy(blobs_df, num_tasks):
        candidate_counts.append(len(deserialise_blobs(blobs_df.toArrow())))
        return by_tile(blobs_df, num_tasks)

    monkeypatch.setattr(vector_cells, "by_tile", by_tile_spy)
    points_df = materialize(
        local_table(
            spark, enumerate(vectors.tolist()), "point long, scaled array<double>"
        )
    )
    nearest = squared_distances(vectors, vectors).argsort()[:, 1 : k + 1].tolist()
    expected = [
        (point, neighbour)
        for point, neighbours in enumerate(nearest)
        for neighbour in neighbours
    ]
    assert_rows(find_nearest_neighbours(points_df, k).drop("distance"), expected)
    assert candidate_counts[0] < 2 * len(expected)


def test_cogroup_does_not_shuffle_bucketed_blocks(spark, tmp_path):
    tiles_df = spark.range(9).toDF("tile")
    blocks = BucketedTable.write(
        tiles_df, "tile", str(tmp_path / "blocks"), least_buckets=4
    )
    result_df = blocks.cogroup(tiles_df).applyInArrow(
        lambda left, right: left.select(["tile"])[: len(right)], "tile long"
    )
    with recorded_plans(spark) as plans:
        assert_rows(result_df.checkpoint(), zip(range(9)))
    assert plans[0].count("Exchange") == 1
