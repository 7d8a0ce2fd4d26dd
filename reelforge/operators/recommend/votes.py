"""Per-tile scoring: sums similarity-weighted ratings (votes) for the neighbours of each user's rated movies."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelforge.functions.numbers import RANK_DECIMALS
from reelforge.operators.recommend.sparse_product import ranges
from reelforge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

VOTE_SCHEMA = pa.schema(
    {
        "user_id": "int64",
        "rec_rank": "int32",
        "movie_id": "int64",
        "score": "double",
        "seed_count": "int64",
    }
)
_VOTES_PER_PASS = 1 << 15


def top_k_by_votes(cells: pa.Table, neighbour_lists: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` unseen movies, given all their cells and each seed's ``listed`` neighbours."""
    cells, neighbours = cells.take(
        cells["user_id"].to_numpy().argsort()
    ), pc.list_flatten(neighbour_lists["listed"])
    user_ids, rated_ids, ratings = (
        cells[name].to_numpy() for name in ("user_id", "movie_id", "rating_sum")
    )
    neighbour_idx, movie_ids = pd.factorize(
        pc.struct_field(neighbours, "movie_id").to_numpy(), sort=True
    )
    similarity = pc.struct_field(neighbours, "similarity").to_numpy()
    seen_idx = pd.Index(movie_ids).get_indexer(rated_ids)
    # Non-seed movies get index -1, which maps to the empty list appended here.
    sizes = np.append(pc.list_value_length(neighbour_lists["listed"]).to_numpy(), 0)
    seed_idx = pd.Index(neighbour_lists["seed_id"].to_numpy()).get_indexer(rated_ids)
    starts = (sizes.cumsum() - sizes)[seed_idx]
    lengths = sizes[seed_idx]

    cumulative_cost = (lengths + 1).cumsum()
    results = []
    split_points = cumulative_cost.searchsorted(
        np.arange(0, cumulative_cost[-1], _VOTES_PER_PASS)
    )
    for low, high in pairwise(
        np.unique([*user_ids.searchsorted(user_ids[split_points]), len(user_ids)])
    ):
        user_idx, batch_user_ids = pd.factorize(user_ids[low:high])
        cell_idx, positions = ranges(starts[low:high], lengths[low:high])
        keys, pair_idx = np.unique(
            user_idx[cell_idx] * len(movie_ids) + neighbour_idx[positions],
            return_inverse=True,
        )
        scores = np.bincount(pair_idx, ratings[low + cell_idx] * similarity[positions])
        counts = np.bincount(pair_idx)
        seen_keys = (user_idx * len(movie_ids) + seen_idx[low:high])[
            seen_idx[low:high] >= 0
        ]
        pair_user, pair_movie = np.divmod(keys, len(movie_ids))
        unseen = np.flatnonzero(~pd.Index(keys).isin(seen_keys))
        # Keys are sorted by user and movie, so a stable sort breaks ties by ascending movie id.
        score_rank = np.unique(
            np.rint(scores[unseen] * 10.0**RANK_DECIMALS), return_inverse=True
        )[1]
        ranked = unseen[np.argsort((pair_user[unseen] << 32) - score_rank, stable=True)]
        rank = np.arange(1, len(ranked) + 1) - pair_user[ranked].searchsorted(
            pair_user[ranked]
        )
        top_k = ranked[rank <= k]
        results.append(
            (
                batch_user_ids[pair_user[top_k]],
                rank[rank <= k],
                movie_ids[pair_movie[top_k]],
                scores[top_k],
                counts[top_k],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)], VOTE_SCHEMA
    )
