"""Tests for scoring invariants that hold regardless of what the saved tree models have learned."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from reelforge.errors import MissingInputError
from reelforge.plans import scoring
from tests.odd_tables import at
from tests.support import compute_roc_auc, assert_rows, run_duckdb_query, write_tables

GENRE_LEVELS_SQL = """
    WITH means AS (SELECT movie_id, avg(rating) AS mean FROM ratings GROUP BY 1),
    tagged AS (SELECT DISTINCT movie_id, trim(unnest(split(genres, '|'))) AS genre FROM enriched_movies),
    levels AS (SELECT genre, avg(mean) AS level FROM tagged JOIN means USING (movie_id) GROUP BY 1),
    asked AS (SELECT DISTINCT request_id, unnest(genres) AS genre FROM scoring_requests)
    SELECT request_id, avg(level) AS level FROM asked JOIN levels USING (genre) GROUP BY 1
"""


def test_predicted_ratings_have_one_decimal_and_correlate_with_genre_means(
    spark, sample_dir, trained
):
    scores = scoring.predict_request_ratings(
        spark, sample_dir, trained.folder
    ).toPandas()
    assert scores.request_id.is_unique
    assert (scores.accepted == scores.predicted_rating.notna()).all()
    assert set(scores.predicted_rating.dropna()) <= {
        tenths / 10 for tenths in range(51)
    }
    with_genre_means = scores.merge(run_duckdb_query(GENRE_LEVELS_SQL, sample_dir))
    assert with_genre_means.predicted_rating.corr(with_genre_means.level) >= 0.2


def test_hit_predictions_are_consistent_with_used_rating(spark, sample_dir, trained):
    scores = scoring.predict_request_hits(spark, sample_dir, trained.folder).toPandas()
    assert scores[~scores.accepted].iloc[:, 2:].isna().all(axis=None)
    scores = scores[scores.accepted]
    assert set(scores.rating_source) == {"user", "model"}
    assert ((scores.prediction == "Hit") == (scores.probability > 0.5)).all()
    assert (
        (scores.confidence - 50 - 100 * (scores.probability - 0.5).abs()).abs()
        <= 0.0501
    ).all()
    assert (
        scores.probability[scores.used_rating >= 3.5].mean()
        > scores.probability[scores.used_rating < 3].mean()
    )


def test_scoring_ignores_unknown_features_and_validates_required_fields(
    spark, trained, tmp_path
):
    requests = [
        (1, at(0), "One", 1999, 100, ["Drama", "Comedy"], ["Nobody"]),
        (
            2,
            at(9),
            None,
            1999,
            100,
            ["Comedy", None, "Unknown", "Drama", "Drama"],
            None,
            1,
        ),
        (3, at(0), "Ten-point rating", 1999, 0, [], None, None, 8.0),
        (4, at(0), "No year", None, 100, []),
        (5, at(0), "No runtime", 1999, None, []),
        (6, at(0), "No genres", 1999, 100, None),
    ]
    data_dir = write_tables(tmp_path, scoring_requests=requests + requests[:1])
    scores = {
        row.request_id: row
        for row in scoring.predict_request_hits(
            spark, data_dir, trained.folder
        ).collect()
    }
    assert [scores[request_id].accepted for request_id in range(1, 7)] == [True] * 3 + [
        False
    ] * 3
    assert scores[1][1:] == scores[2][1:]
    assert (scores[3].rating_source, scores[3].used_rating) == ("user", 8.0)


def test_missing_regressor_falls_back_to_default_only_for_hit_predictions(
    spark, odd_dir, trained, tmp_path
):
    with pytest.raises(MissingInputError, match="No classifier is saved"):
        scoring.predict_request_hits(spark, odd_dir, str(tmp_path))
    shutil.copytree(Path(trained.folder) / "classifier", tmp_path / "classifier")
    with pytest.raises(MissingInputError, match="No regressor is saved"):
        scoring.predict_request_ratings(spark, odd_dir, str(tmp_path))
    unrated_df = scoring.predict_request_hits(spark, odd_dir, str(tmp_path)).where(
        "rating_source != 'user'"
    )
    assert_rows(
        unrated_df.select("rating_source", "used_rating").distinct(), [("default", 3.0)]
    )


def test_uploaded_csv_scores_match_equivalent_request(
    spark, odd_dir, trained, tmp_path
):
    scoring.score_uploaded_csv(spark, odd_dir, trained.folder, str(tmp_path))
    scores_by_line = {
        row.line_no: row
        for row in spark.read.parquet(f"{tmp_path}/upload_scores.parquet").collect()
    }
    assert {line_no: row[3:8] for line_no, row in scores_by_line.items()} == {
        2: (True, "Ferry, The", 1999, 101.0, 3),
        4: (True, None, 2001, 95.0, 0),
        5: (True, "Zero", 2001, 0.0, 0),
        6: (False, None, None, None, None),
        7: (False, None, None, None, None),
        8: (True, "Ferry, The", 1999, 101.0, 3),
    }
    request = (
        1,
        at(0),
        "",
        1999,
        101,
        ["Drama", "Comedy"],
        ["Ana Moor", "Bo Vik", "Ana Moor"],
    )
    data_dir = write_tables(tmp_path, scoring_requests=[request])
    rating = scoring.predict_request_ratings(spark, data_dir, trained.folder).first()
    hit = scoring.predict_request_hits(spark, data_dir, trained.folder).first()
    assert (
        scores_by_line[2][8:]
        == scores_by_line[8][8:]
        == (rating.predicted_rating, hit.probability, hit.prediction)
    )


def test_form_scores_match_equivalent_rating_and_hit_requests(spark, trained, tmp_path):
    movies = [
        (
            1,
            "Ferry (1999)",
            "Music|Action & Adventure",
            101.9,
            "Ana Moor|Bo Vik|Ana Moor",
        ),
        (2, "Undated", None, 0.0),
    ]
    requests = [(1, at(0), "", 1999, 101, ["Action", "Adventure", "Musical"])]
    data_dir = write_tables(
        tmp_path,
        enriched_movies=movies,
        ratings=[(1, 1, 4.5)],
        search_requests=[
            (1, at(0), "ferry (1999)"),
            (2, at(0), "undated"),
            (3, at(0), "unknown"),
        ],
        scoring_requests=[*requests, (2, *requests[0][1:], None, 3, 4.5)],
        provider_hits=[],
        provider_details=[],
    )
    rating = (
        scoring.predict_request_ratings(spark, data_dir, trained.folder)
        .where("request_id = 1")
        .first()
    )
    hit = (
        scoring.predict_request_hits(spark, data_dir, trained.folder)
        .where("request_id = 2")
        .first()
    )
    expected_scores = rating.predicted_rating, hit.probability, hit.prediction
    expected = [
        (
            1,
            "local",
            1999,
            101,
            3,
            "Action|Adventure|Musical",
            4.5,
            True,
            *expected_scores,
        ),
        (2, "local", None, 0, 0, "", 0.0, False, None, None, None),
    ]
    assert_rows(
        scoring.score_prediction_forms(spark, data_dir, trained.folder), expected
    )


def test_backtest_predicts_without_actual_rating(spark, sample_dir, trained):
    backtest = scoring.prerelease_backtest(spark, sample_dir, trained.folder).toPandas()
    labels = trained.hits.query("side == 'train'")[["movie_id", "avg_rating", "hit"]]
    assert len(backtest.merge(labels)) == len(backtest) == len(labels)
    assert (backtest.residual == backtest.predicted_rating - backtest.avg_rating).all()
    assert 1 - (backtest.residual**2).mean() / backtest.avg_rating.var(ddof=0) >= 0.1
    assert compute_roc_auc(backtest.hit, backtest.probability) >= 0.6
