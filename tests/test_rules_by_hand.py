"""Tests for search and recommendation logic, using tables small enough to verify by hand."""

from __future__ import annotations

import pytest

from reelforge.plans import features
from tests.odd_tables import at
from tests.support import assert_rows, write_tables

MOVIES = [
    (1, "Harbour (2000)", "Drama|War", 100.7, "Ana Moor|Bo Vik", None),
    (2, "Harbour Lights (2005)", " Drama||", 90.0, "Ana Moor", None),
    (3, "Tundra (2000)", "Drama|War", 80.0, "Cy Dunn", None),
    (4, "Steppe (2000)", "Drama|War", None, "Di Moore", None),
    (5, "Circus", "Comedy", 70.0, "Ed Fox", "Family"),
]
# Movie 1 has exactly 100 distinct raters and movie 2 has 99, one of whom rates twice. Movies 3 and 4 tie on rating.
RATINGS = [(user_id, 1, 4.0) for user_id in range(100)] + [
    (user_id, 2, 3.0) for user_id in [*range(200, 299), 200]
]
RATINGS += [(0, 3, 5.0), (1, 4, 5.0), (299, 2, None)]
PAYLOAD = """{
    "runtime": 88, "release_date": "2010-01-01",
    "genres": [{"name": "Family"}], "credits": {"cast": [{"name": "Cy Dunn"}]}
}"""
REQUESTS = [
    (1, at(0), " HARBOUR "),
    (2, at(0), "lights"),
    (3, at(0), "Tundro"),
    (4, at(0), "abroad"),
    (5, at(0), "harbour", "movie", None, 5, 71),
    (6, at(0), "harbour", None, None, None, 71),
    (7, at(0), "moor", "actor"),
    (8, at(0), "qqqq"),
    (9, at(0), " "),
    (10, at(0), "abroad", "movie", 1991),
    (11, at(0), "abroad", "movie", 1992),
    (12, at(0), "tundra (2000)", "movie", 1999),
    (13, at(0), "tundra (2000)", "movie", 1998),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        movies=[movie[:3] for movie in MOVIES],
        enriched_movies=MOVIES,
        ratings=RATINGS,
        holdout_ratings=[
            (1, 3, 2.0),
            (2, 2, 4.0),
            (3, 1, 1.0),
            (4, 5, None),
            (200, 5, 3.0),
        ],
        search_requests=REQUESTS,
        provider_hits=[
            (1, 1, "Abroad", None, at(0), 71, "Abroad", "2010-01-01", 7.5, 10),
            (1, 2, "Abroad", None, at(0), 72, "Abroad Again", "1990-05-05", 6.0, 3),
            (2, 1, "tundro", None, at(0), 73, "Tundro", None, None, None),
        ],
        provider_details=[(1, 71, at(0), PAYLOAD)],
    )


def test_linear_baseline_matches_least_squares_fit(spark, tmp_path):
    movies = [
        (i, f"A ({year})", "Drama", 90.0, f"Actor {i}")
        for i, year in enumerate([2000, 2010, 2000])
    ]
    ratings = [(1, 0, 1.0), (1, 1, 2.0), (1, 2, 4.0)]
    holdout = [(2, 0, 2.0), (2, 2, 4.0)]
    baselines_df = features.linear_baselines(
        spark,
        write_tables(
            tmp_path, enriched_movies=movies, ratings=ratings, holdout_ratings=holdout
        ),
    )
    assert_rows(
        baselines_df.select("cast_coef", "intercept", "mse", "r2"),
        [(1.0, 0.0, 0.5, 0.5)] * 2,
    )
