"""Per-tile evaluation: counts the cases in which a seed's recommendations include a user's new holdout movie."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelforge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Values of a cell's ``kind``: training rating, holdout rating, or holdout rating with a null movie id.
RATED, TESTED, UNNAMED = range(3)
SUCCESS_COUNT_COLUMNS = ["success_count", "baseline_count"]
COUNT_SCHEMA = pa.schema(
    {"route": "string"} | dict.fromkeys(["case_count", *SUCCESS_COUNT_COLUMNS], "int64")
)


def counted_cases(cells: pa.Table, seeds: pa.Table) -> pa.Table:
    """Count evaluation cases and successes by route for one tile of users.

    Each distinct ``seed_id`` has a ``route`` and a recommendation list in each of the ``SUCCESS_COUNT_COLUMNS``.
    """
    (user_idx, user_ids), (movie_idx, movie_ids) = (
        pd.factorize(cells[name].to_numpy()) for name in ("user_id", "movie_id")
    )
    kind, keys, movie_ids = (
        cells["kind"].to_numpy(),
        user_idx << 32 | movie_idx,
        pd.Index(movie_ids),
    )
    test_keys = pd.Index(keys[kind == TESTED]).unique()
    relevant_keys = test_keys[~test_keys.isin(keys[kind == RATED])]
    has_relevant = np.zeros(len(user_ids), bool)
    has_relevant[relevant_keys.to_numpy() >> 32] = has_relevant[
        user_idx[kind == UNNAMED]
    ] = True

    seed_idx = pd.Index(seeds["seed_id"].to_numpy()).get_indexer(movie_ids)[movie_idx]
    is_case = (kind == RATED) & has_relevant[user_idx] & (seed_idx >= 0)
    user_idx, seed_idx = user_idx[is_case], seed_idx[is_case]

    def find_successful_seeds(rec_lists: pa.ChunkedArray) -> np.ndarray:
        sizes = pc.list_value_length(rec_lists).to_numpy()
        rec_idx = movie_ids.get_indexer(pc.list_flatten(rec_lists).to_numpy())
        starts = (sizes.cumsum() - sizes)[seed_idx]
        lengths = sizes[seed_idx]
        is_success = np.zeros(len(seed_idx), bool)
        for position in range(sizes.max()):
            cases = np.flatnonzero(lengths > position)
            is_success[cases] |= (
                relevant_keys.get_indexer(
                    user_idx[cases] << 32 | rec_idx[starts[cases] + position]
                )
                >= 0
            )
        return seed_idx[is_success]

    route_idx, routes = pd.factorize(seeds["route"].to_numpy())
    seeds_by_metric = [
        seed_idx,
        *[find_successful_seeds(seeds[name]) for name in SUCCESS_COUNT_COLUMNS],
    ]
    return pa.table(
        [
            list(routes),
            *[
                np.bincount(route_idx[idx], minlength=len(routes))
                for idx in seeds_by_metric
            ],
        ],
        COUNT_SCHEMA,
    )
