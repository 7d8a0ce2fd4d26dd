"""Tests for the recommender's storage, estimates and results under extreme data skew."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from reelforge import settings
from reelforge.operators.recommend import users as users_module
from reelforge.plans.definitions import sql_definitions
from reelforge.runtime import local_table
from tests.support import (
    assert_rows,
    session_settings,
)

SQL_DEFINITIONS = sql_definitions()
COSINE_SIMILARITY_SQL = """
    WITH cells AS (SELECT movie_id, user_id, sum(rating) AS stars FROM ratings WHERE rating NOTNULL GROUP BY ALL),
    unit AS (SELECT *, stars / sqrt(sum(stars ** 2) OVER (PARTITION BY movie_id)) AS weight FROM cells)
    SELECT seed.movie_id AS seed_id, other.movie_id, sum(seed.weight * other.weight) AS cosine
    FROM unit seed JOIN unit other USING (user_id) WHERE seed.movie_id <> other.movie_id GROUP BY ALL
"""


ON_A_GRID = {settings.GRID_COPIES.key: 10_000}
BY_USER = {settings.GRID_COPIES.key: 0}
NEIGHBOUR_CONFIGS = {
    "few tiles": ON_A_GRID,
    "wide movies": ON_A_GRID | {settings.TILE_CELLS.key: 600},
    "many blocks": ON_A_GRID | {settings.TILE_CELLS.key: 220},
    "whole lists": BY_USER,
    "bounded and sliced lists": BY_USER
    | {settings.TILE_CELLS.key: 3_000, settings.LONG_LIST_THRESHOLD.key: 50},
}


@pytest.mark.parametrize("tile_cells", [settings.TILE_CELLS.default, 12])
def test_evaluate_routes_uses_distributed_join_only_for_heavy_users(
    spark, monkeypatch, tile_cells
):
    rng = random.Random(7)
    joined_user_ids = set()
    original_lookup_join = users_module.lookup_join
    train_pairs = {(0, movie) for movie in range(25)} | {
        (user, rng.randrange(32)) for user in list(range(1, 200)) * 3
    }
    test_pairs = [
        (0, 27),
        (0, 27),
        (1, None),
        (None, 3),
        *[(rng.randrange(2, 220), rng.randrange(32)) for _ in range(250)],
    ]
    recs_by_seed = {
        seed: rng.sample([movie for movie in range(40) if movie != seed], seed % 3)
        for seed in range(30)
    }
    rec_rows = [
        (seed, f"route {len(recs)}", 100 - seed, movie, rank)
        for seed, recs in recs_by_seed.items()
        for rank, movie in list(enumerate(recs, start=1)) or [(0, None)]
    ]
    expected = {f"route {size}": np.zeros(3, int) for size in range(3)}
    for user, seed in train_pairs:
        unseen = {
            movie
            for test_user, movie in test_pairs
            if test_user == user and (user, movie) not in train_pairs
        }
        if unseen and seed in recs_by_seed:
            baseline_recs = [movie for movie in recs_by_seed if movie != seed][
                : len(recs_by_seed[seed])
            ]
            expected[f"route {len(recs_by_seed[seed])}"] += [
                1,
                bool(unseen & set(recs_by_seed[seed])),
                bool(unseen & set(baseline_recs)),
            ]

    def lookup_join_spy(facts_df, *args, **kwargs):
        if "user_id" in facts_df.columns:
            joined_user_ids.update(row.user_id for row in facts_df.collect())
        return original_lookup_join(facts_df, *args, **kwargs)

    monkeypatch.setattr(users_module, "lookup_join", lookup_join_spy)
    recs_df = local_table(
        spark,
        rec_rows,
        "seed_id long, route string, voters long, movie_id long, rec_rank int",
    )
    schema = "user_id long, movie_id long, rating double"
    split_dfs = [
        local_table(spark, [(*pair, 3.0) for pair in pairs], schema)
        for pairs in (train_pairs, test_pairs)
    ]
    with session_settings(spark, {settings.TILE_CELLS.key: tile_cells}):
        result_df = users_module.evaluate_routes(recs_df, *split_dfs)
        counts_df = result_df.select(
            "route", "case_count", "success_count", "baseline_count"
        )
        assert_rows(
            counts_df, [(route, *counts.tolist()) for route, counts in expected.items()]
        )
    assert len(joined_user_ids) < 30 and (0 in joined_user_ids) == (tile_cells == 12)
