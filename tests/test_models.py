"""Tests for classifier and regressor training, persistence and validation, evaluated on held-out ratings."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from reelforge.errors import MissingInputError
from reelforge.operators.learning.features import prepare_request_films
from reelforge.operators.learning.models import HitClassifier, RatingRegressor
from reelforge.operators.learning.training_data import TrainingData
from reelforge.plans import catalog, features, segments, training, validation
from reelforge.plans.definitions import sql_definitions
from reelforge.plans.scoring import feature_importance, importance_by_family
from reelforge.sources.dataset import Dataset
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    compute_roc_auc,
    assert_rows,
    read_report,
    run_duckdb_query,
    write_tables,
)

SQL_DEFINITIONS = sql_definitions()


def split_train_test(scored):
    return scored.query("side == 'train'"), scored.query("side == 'test'")


def test_classifier_meets_auc_thresholds_on_train_and_test(trained, sample_dir):
    labels = run_duckdb_query(SQL_DEFINITIONS["hit_labels"], sample_dir)[
        ["side", "movie_id", "rating_count", "hit"]
    ]
    assert len(trained.hits.merge(labels)) == len(trained.hits) == len(labels)
    assert (trained.hits.predicted == (trained.hits.probability > 0.5)).all()
    train, test = split_train_test(trained.hits)
    assert compute_roc_auc(train.hit, train.probability) >= 0.8
    assert compute_roc_auc(test.hit, test.probability) >= 0.7


def test_classifier_report_matches_predictions(trained):
    (train, test), report = split_train_test(trained.hits), read_report(
        trained.folder, "classifier_report"
    )
    assert report["train_balance"]["hit_count"] == train.hit.sum()
    assert report["test_balance"]["movie_count"] == len(test)
    assert (
        report["test_confusion_matrix"]["true_pos"] == (test.hit & test.predicted).sum()
    )
    assert report["test_roc_auc"] == pytest.approx(
        compute_roc_auc(test.hit, test.probability)
    )


def test_regressor_beats_mean_baseline_on_holdout(trained):
    train, test = split_train_test(trained.ratings)
    assert (
        1
        - ((train.predicted_rating - train.avg_rating) ** 2).mean()
        / train.avg_rating.var(ddof=0)
        >= 0.1
    )
    test_mse = ((test.predicted_rating - test.avg_rating) ** 2).mean()
    assert test_mse < ((train.avg_rating.mean() - test.avg_rating) ** 2).mean()
    assert read_report(trained.folder, "regressor_report")["test_errors"][
        "mse"
    ] == pytest.approx(test_mse)
    assert (trained.ratings.groupby("movie_id").predicted_rating.nunique() == 1).all()


def test_classifier_trains_from_raw_tables_only(spark, sample_dir, tmp_path):
    settings = HitClassifier.PRESETS["compact"]
    scored = training.train_hit_classifier_by_user_split(
        spark, sample_dir, str(tmp_path), settings
    ).toPandas()
    counts = run_duckdb_query(
        "SELECT count(rating) AS rated FROM ratings SEMI JOIN movies USING (movie_id)",
        sample_dir,
    )
    assert scored.rating_count.sum() == counts.rated[0]
    train, test = split_train_test(scored)
    assert compute_roc_auc(train.hit, train.probability) >= 0.8
    assert compute_roc_auc(test.hit, test.probability) >= 0.65
    layout = HitClassifier.load(spark, str(tmp_path)).layout
    assert (layout.leading, layout.trailing, layout.stars) == (
        ["avg_rating", "year"],
        [],
        [],
    )


def test_unreadable_holdout_falls_back_to_user_split(spark, tmp_path, caplog):
    tables = generate_edge_case_rows()
    data_dir = write_tables(
        tmp_path, movies=tables["movies"], ratings=tables["ratings"]
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "holdout_ratings.parquet").write_text("not parquet")
    settings = replace(HitClassifier.PRESETS["full"], trees=2, depth=2)
    assert set(
        training.train_hit_classifier(spark, data_dir, settings=settings)
        .toPandas()
        .side
    ) == {"train", "test"}
    assert "split by user" in caplog.text


def test_regressor_requires_holdout_ratings(spark, tmp_path):
    with pytest.raises(MissingInputError, match="holdout_ratings"):
        training.train_rating_regressor(
            spark, write_tables(tmp_path, enriched_movies=[], ratings=[])
        )


def test_model_learns_frequent_actor_and_keeps_rare_actors_in_layout(spark, tmp_path):
    casts = [
        f"Extra {i}|Busy Star" if i % 3 == 0 else f"Extra {i}|Other {i}"
        for i in range(60)
    ]
    data_dir = write_tables(
        tmp_path,
        enriched_movies=[
            (movie_id, "A (1999)", "Drama", 90.0, cast)
            for movie_id, cast in enumerate(casts)
        ],
        ratings=[
            (1, movie_id, 5.0 if movie_id % 3 == 0 else 2.0) for movie_id in range(60)
        ],
    )
    data = Dataset(spark, data_dir)
    settings = replace(RatingRegressor.PRESETS["compact"], trees=1)
    model = RatingRegressor.fit(
        TrainingData.prepare(data.enriched, data.ratings).training_set(), settings
    )
    importances = {
        row.feature: row.importance for row in model.importances(spark).collect()
    }
    assert (
        importances["star_Busy_Star"],
        importances["star_Extra_7"],
        len(model.layout.stars),
    ) == (1.0, 0.0, 101)


def test_sparse_actor_feature_affects_prediction(spark, tmp_path):
    casts = ["Rare Star" if i < 30 else f"Actor {i % 400}" for i in range(20_000)]
    data_dir = write_tables(
        tmp_path,
        enriched_movies=[
            (movie_id, "A (1999)", "Drama", 90.0, cast)
            for movie_id, cast in enumerate(casts)
        ],
        ratings=[
            (1, movie_id, 5.0 if movie_id < 30 else 2.0 + movie_id % 3 / 2)
            for movie_id in range(20_000)
        ],
    )
    data = Dataset(spark, data_dir)
    settings = replace(RatingRegressor.PRESETS["compact"], trees=1)
    training_data = TrainingData.prepare(data.enriched, data.ratings)
    model = RatingRegressor.fit(training_data.training_set(), settings)
    with_star, without_star = (
        model.score(training_data.films.where("movie_id IN (0, 30)"))
        .orderBy("movie_id")
        .collect()
    )
    assert model.layout.stars[-1] == "Rare Star"
    assert with_star.predicted_rating > without_star.predicted_rating + 2


def test_model_feature_count_matches_layout(spark, trained):
    for model_class, star_count in ((HitClassifier, 500), (RatingRegressor, 1000)):
        model = model_class.load(spark, trained.folder)
        assert (model.trees.numFeatures, len(model.layout.stars)) == (
            len(model.layout.features()),
            star_count,
        )


def test_jobs_handle_high_cardinality_genres(spark, tmp_path):
    movies = [
        (
            movie_id,
            f"A ({1950 + movie_id % 50})",
            f"Tag{movie_id:04}|Main{movie_id % 7 // 3}",
            90.0,
            "B",
            "Tag499",
        )
        for movie_id in range(5000)
    ]
    ratings = [(1, movie_id, 1.0 + movie_id % 5) for movie_id in range(5000)]
    data_dir = write_tables(
        tmp_path,
        movies=movies,
        enriched_movies=movies,
        ratings=ratings,
        holdout_ratings=ratings[:9],
    )
    assert catalog.reconcile_genres(spark, data_dir).first().model_genres == "|".join(
        f"Tag499{digit}" for digit in range(10)
    )
    features_df = features.regressor_features(spark, data_dir).where(
        "side = 'train' AND movie_id = 4999"
    )
    expected = [
        (0, "year"),
        (1, "Main0"),
        (5003, "Tag4999"),
        (5004, "runtime"),
        (5005, "cast_size"),
        (5006, "star_B"),
    ]
    assert_rows(features_df.select("feature_index", "feature"), expected)
    stump_settings = replace(RatingRegressor.PRESETS["compact"], trees=1, depth=1)
    assert (
        training.train_rating_regressor(
            spark, data_dir, settings=stump_settings
        ).count()
        == 5009
    )

    clustered = (
        segments.cluster_catalog(spark, data_dir, starts=1)
        .toPandas()
        .sort_values("movie_id")
    )
    entries = segments.clustering_features(spark, data_dir).toPandas()
    feature_matrix = (
        entries.pivot(index="movie_id", columns="feature", values="scaled_value")
        .fillna(0)
        .to_numpy()
    )
    centred = feature_matrix - feature_matrix.mean(0)
    pc1_scores = clustered.pca_1.to_numpy()
    np.testing.assert_allclose(
        centred @ (centred.T @ pc1_scores) / (pc1_scores @ pc1_scores),
        pc1_scores,
        atol=1e-8,
    )


def test_training_is_independent_of_input_partitioning(spark, sample_dir, trained):
    data = Dataset(spark, sample_dir)
    training_data = TrainingData.prepare(
        data.enriched.repartition(5), data.ratings.repartition(3), data.holdout
    )
    model = HitClassifier.fit(
        training_data.training_set(), HitClassifier.PRESETS["compact"]
    )
    columns = ["side", "movie_id", "probability"]
    assert_rows(
        model.score(training_data.cases()).select(columns),
        trained.hits[columns].itertuples(index=False),
    )


def test_reuse_loads_saved_model_without_retraining(
    spark, sample_dir, trained, monkeypatch
):
    monkeypatch.delattr(RatingRegressor, "fit")
    rescored_df = training.train_rating_regressor(
        spark, sample_dir, trained.folder, reuse=True
    )
    assert_rows(rescored_df, trained.ratings.itertuples(index=False))


def test_feature_vectors_match_long_format_entries(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    layout = (
        TrainingData.prepare(data.enriched, data.ratings)
        .vocabulary()
        .classifier_layout()
    )
    films_df = prepare_request_films(data.scoring_requests)
    vector_entries = [
        (request_id, int(index), float(vector[int(index)]))
        for request_id, vector in layout.with_vectors(films_df)
        .select("request_id", "features")
        .collect()
        for index in np.flatnonzero(vector.toArray())
    ]
    entries_df = (
        layout.listing(spark)
        .entries(films_df, "request_id")
        .where("feature_value != 0")
    )
    assert_rows(
        entries_df.select("request_id", "feature_index", "feature_value"),
        vector_entries,
    )


def test_serving_parity_reports_mismatched_features(spark, trained, tmp_path):
    model = RatingRegressor.load(spark, trained.folder)
    star = model.layout.stars[0]
    movies = [
        (1, "A (1990)", "Drama", 90.0, star),
        (2, "No year", " Drama", 90.5, f" {star}|"),
        (3, "C (1990)", None, None, "nan"),
    ]
    data_dir = write_tables(
        tmp_path,
        enriched_movies=[*movies, (4, "Unrated")],
        ratings=[(1, movie_id, 3.0) for movie_id in (1, 2, 3)],
    )
    parity_df = validation.check_serving_parity(
        spark, data_dir, trained.folder, data_dir
    )
    mismatches = "year|Drama|runtime|cast_size|star_" + star.replace(" ", "_")
    n_features = len(model.layout.features())
    assert_rows(
        parity_df.select(parity_df.columns[:4]),
        [
            (1, n_features, 0, ""),
            (2, n_features, 5, mismatches),
            (3, n_features, 1, "cast_size"),
        ],
    )
    assert parity_df.where(
        "mismatch_count = 0 AND training_rating <> serving_rating"
    ).isEmpty()
    assert read_report(data_dir, "parity_report") == {
        "movies": 3,
        "with_mismatches": 2,
        "all_match": False,
    }


def test_serving_parity_reproduces_training_predictions(spark, sample_dir, trained):
    parity_df = validation.check_serving_parity(
        spark, sample_dir, trained.folder
    ).select("movie_id", "training_rating")
    assert_rows(
        parity_df,
        split_train_test(trained.ratings)[0][
            ["movie_id", "predicted_rating"]
        ].itertuples(index=False),
    )


def test_importances_are_normalized_and_rank_avg_rating_first(spark, trained):
    top_features = (
        feature_importance(spark, trained.folder).toPandas().sort_values("feature_rank")
    )
    groups = (
        importance_by_family(spark, trained.folder).toPandas().sort_values("group_rank")
    )
    assert (top_features.feature_rank.tolist(), groups.group_rank.tolist()) == (
        list(range(1, 11)),
        list(range(1, 6)),
    )
    assert (
        top_features.importance.is_monotonic_decreasing
        and groups.importance.is_monotonic_decreasing
    )
    assert top_features.feature.iloc[0] == groups.feature_group.iloc[0] == "avg_rating"
    assert top_features.importance.iloc[0] == groups.importance.iloc[0]
    assert 5 / 6 <= groups.importance.sum() <= 1 + 1e-12


def test_classifier_save_load_round_trip(spark, sample_dir, trained):
    result = validation.verify_saved_classifier(
        spark, sample_dir, trained.folder
    ).first()
    _, test = split_train_test(trained.hits)
    is_hit = (test.avg_rating >= result.rating_threshold) & (
        test.rating_count >= result.count_threshold
    )
    assert (result.movie_count, result.hit_count, result.changed_by_reload) == (
        len(test),
        is_hit.sum(),
        0,
    )
    assert result.accuracy == pytest.approx((is_hit == test.predicted).mean())
    assert result.roc_auc == pytest.approx(compute_roc_auc(is_hit, test.probability))
    assert result.roc_auc >= 0.7


def test_saved_classifier_roc_curve_matches_test_scores(spark, sample_dir, trained):
    _, test = split_train_test(trained.hits)
    hits = test.probability[test.hit == 1]
    flops = test.probability[test.hit == 0]
    expected = [
        (
            cutoff,
            int((hits >= cutoff).sum()),
            int((flops >= cutoff).sum()),
            (hits >= cutoff).mean(),
            (flops >= cutoff).mean(),
        )
        for cutoff in set(test.probability)
    ]
    assert_rows(
        validation.classifier_roc_curve(spark, sample_dir, trained.folder), expected
    )


def test_validation_evaluates_only_complete_records(spark, sample_dir, trained):
    result = validation.validate_rating_model(spark, sample_dir, trained.folder).first()
    complete_sql = r"SELECT movie_id FROM enriched_movies WHERE runtime NOTNULL AND regexp_matches(title, '\(\d{4}\)')"
    train, _ = split_train_test(trained.ratings)
    complete = train[
        train.movie_id.isin(run_duckdb_query(complete_sql, sample_dir).movie_id)
    ]
    assert result.complete_count == len(complete)
    assert result.mse == pytest.approx(
        ((complete.predicted_rating - complete.avg_rating) ** 2).mean()
    )
    assert result.target_variance == pytest.approx(complete.avg_rating.var(ddof=0))
    assert result.passed
    assert result.test_strong == (result.test_r2 > 0.3)


def test_validation_skips_missing_regressor_and_raises_on_missing_classifier(
    spark, sample_dir, tmp_path, caplog
):
    assert validation.validate_rating_model(spark, sample_dir, str(tmp_path)).isEmpty()
    assert "skipped" in caplog.text
    with pytest.raises(MissingInputError, match="No classifier is saved"):
        validation.verify_saved_classifier(spark, sample_dir, str(tmp_path))


def test_validation_reports_missing_column(spark, sample_dir, trained, tmp_path):
    Dataset(spark, sample_dir).enriched.drop("runtime").write.parquet(
        str(tmp_path / "enriched_movies.parquet")
    )
    with pytest.raises(MissingInputError, match="runtime"):
        validation.validate_rating_model(spark, [tmp_path, sample_dir], trained.folder)
