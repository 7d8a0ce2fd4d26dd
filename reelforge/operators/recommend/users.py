"""Per-user recommendations, and offline evaluation of recommendation lists against holdout ratings."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelforge.operators.core.joins import (
    adaptive_join,
    broadcast_if_small,
    lookup_join,
    apply_bloom_filter,
)
from reelforge.operators.core.parcels import serialise_by_tile, deserialise_blobs
from reelforge.operators.core.ranking import score_desc_order, top_per_group
from reelforge.operators.core.tiles import MAX_TASKS, by_tile, compute_tile_count
from reelforge.operators.recommend.cases import (
    COUNT_SCHEMA,
    RATED,
    TESTED,
    UNNAMED,
    counted_cases,
)
from reelforge.operators.recommend.routing import INDEXED_NEIGHBOURS
from reelforge.operators.recommend.user_tiles import UserTiles
from reelforge.operators.recommend.votes import VOTE_SCHEMA, top_k_by_votes
from reelforge.runtime import materialize, materialize_and_measure, stored_size
from reelforge.settings import TILE_CELLS


def recommend_unseen_movies(
    cells: DataFrame, neighbours: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen catalog movies: user_id, rec_rank, movie_id, title, score and seed_count.

    A movie's score is the sum of rating times similarity over the user's rated seeds that have it among their
    ``neighbours``. Scores are aggregated within tiles of users, which emit only the top ``k`` per user. Skewed users
    with too many votes for one tile fall back to a distributed aggregation.
    """
    titles = materialize(movies.select("movie_id", "title"))
    tile_capacity = TILE_CELLS.of(cells.sparkSession)
    neighbours = neighbours.select("seed_id", "movie_id", "similarity")
    candidates = materialize(
        lookup_join(neighbours, titles, "movie_id", "left_semi", costly=True)
    )
    cells = cells.select("user_id", "movie_id", "rating_sum")
    needs_fallback = (F.col("count") * INDEXED_NEIGHBOURS > tile_capacity) | F.col(
        "user_id"
    ).isNull()
    fallback_users = materialize(
        cells.groupBy("user_id")
        .count()
        .where(needs_fallback)
        .select(F.struct("user_id").alias("user"))
    )
    if stored_size(fallback_users).rows:
        keyed = cells.withColumn("user", F.struct("user_id"))
        regular_cells, fallback_cells = (
            lookup_join(keyed, fallback_users, "user", how).drop("user")
            for how in ("left_anti", "left_semi")
        )
        top_k = _top_k_tiled(regular_cells, candidates, k).unionByName(
            _top_k_distributed(fallback_cells, candidates, k)
        )
    else:
        top_k = _top_k_tiled(cells, candidates, k)
    with_titles = adaptive_join(
        top_k, apply_bloom_filter(titles, candidates, "movie_id"), "movie_id"
    )
    return with_titles.select(
        "user_id", "rec_rank", "movie_id", "title", "score", "seed_count"
    )


def _top_k_tiled(cells: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """Rank movies within tiles of users, sending a seed's neighbour list once per tile that needs it, not per user."""
    spark = cells.sparkSession
    n_tiles = compute_tile_count(spark, cells.count() / TILE_CELLS.of(spark))
    tiled_cells = cells.dropna(subset="movie_id").withColumn(
        "tile", F.pmod(F.xxhash64("user_id"), n_tiles)
    )
    neighbour_agg = F.collect_list(F.struct("movie_id", "similarity"))
    neighbour_lists = materialize(
        neighbours.groupBy("seed_id").agg(neighbour_agg.alias("listed"))
    )
    tile_seeds = apply_bloom_filter(
        tiled_cells.selectExpr("tile", "movie_id AS seed_id"),
        neighbour_lists,
        "seed_id",
    ).distinct()

    def score_tile(blobs: pa.Table, tile_lists: pa.Table) -> pa.Table:
        return (
            top_k_by_votes(deserialise_blobs(blobs), tile_lists, k)
            if len(tile_lists)
            else VOTE_SCHEMA.empty_table()
        )

    n_tasks = min(n_tiles, MAX_TASKS)
    lists_by_tile = by_tile(
        tile_seeds.join(broadcast_if_small(neighbour_lists), "seed_id"), n_tasks
    )
    return (
        by_tile(serialise_by_tile(tiled_cells), n_tasks)
        .cogroup(lists_by_tile)
        .applyInArrow(score_tile, from_arrow_schema(VOTE_SCHEMA))
    )


def _top_k_distributed(cells: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """Rank movies using map-side partial sums and top-k pruning, so no single task receives all of a user's rows."""
    votes = lookup_join(
        cells.select("user_id", F.col("movie_id").alias("seed_id"), "rating_sum"),
        neighbours,
        "seed_id",
    )
    scores = (
        votes.select(
            "user_id",
            "movie_id",
            (F.col("rating_sum") * F.col("similarity")).alias("vote"),
        )
        # Add a null-vote row for each movie the user has rated, so the count check below excludes it.
        .unionByName(cells.select("user_id", "movie_id"), allowMissingColumns=True)
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum("vote").alias("score"),
            F.count("vote").alias("seed_count"),
            F.count("*").alias("rows"),
        )
        .where(F.col("seed_count") == F.col("rows"))
    )
    return top_per_group(
        scores.drop("rows"),
        ["user_id"],
        score_desc_order("score", "movie_id"),
        k,
        "rec_rank",
    )


def evaluate_routes(
    recommendations: DataFrame, cells: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compare the success rate of each ``Recommender.for_catalog`` route with a popularity baseline.

    A user's relevant movies are those rated in ``holdout`` but not in ``cells``. Each seed rated by a user with
    relevant movies is an evaluation case, which succeeds if the seed's recommendations include one of them. Cases
    are counted within tiles of users, falling back to joins for skewed users who do not fit in a tile.
    """
    recommendations = recommendations.select(
        "seed_id", "route", "voters", "movie_id", "rec_rank"
    )
    recommendations, (max_rank,) = materialize_and_measure(
        recommendations, F.max("rec_rank")
    )
    seeds = materialize(
        recommendations.groupBy("seed_id", "route", "voters").agg(
            F.collect_list("movie_id").alias("listed")
        )
    )
    popular = (
        seeds.orderBy(F.desc("voters"), "seed_id")
        .select("seed_id")
        .limit((max_rank or 0) + 1)
        .collect()
    )
    baseline_ids = F.array_remove(
        F.lit([row.seed_id for row in popular]).cast("array<long>"), F.col("seed_id")
    )
    rec_lists = {
        "success_count": F.col("listed"),
        "baseline_count": F.slice(baseline_ids, 1, F.size("listed")),
    }

    train, test = (
        df.select("user_id", "movie_id")
        for df in (cells, holdout.dropna(subset="rating"))
    )
    test_kind = F.when(F.col("movie_id").isNull(), UNNAMED).otherwise(TESTED)
    combined = (
        train.dropna()
        .withColumn("kind", F.lit(RATED))
        .union(test.select("*", test_kind).fillna({"movie_id": 0}))
    )
    tiles = UserTiles.of(combined, combined.count())
    tile_seeds = (
        _replicate_seeds_per_tile(seeds.drop("voters"), tiles.placed(train))
        .withColumns(rec_lists)
        .drop("listed")
    )
    counts = tiles.meet(tiles.placed(combined), tile_seeds, counted_cases, COUNT_SCHEMA)
    if tiles.overfull:
        counts = counts.unionByName(
            _count_cases_distributed(
                tiles.left_over(train), tiles.left_over(test), seeds, rec_lists
            )
        )
    totals = counts.groupBy("route").agg(
        *[F.sum(name).alias(name) for name in COUNT_SCHEMA.names[1:]]
    )
    is_first_row = F.col("rec_rank") <= 1
    return (
        recommendations.groupBy("route")
        .agg(
            F.count_if(is_first_row).alias("seed_count"),
            F.count_distinct("movie_id").alias("listed_movies"),
        )
        .join(totals, "route", "left")
        .fillna(0)
        .withColumns(
            {
                f"{metric}_rate": F.try_divide(f"{metric}_count", "case_count")
                for metric in ("success", "baseline")
            }
        )
    )


def _replicate_seeds_per_tile(seeds: DataFrame, tiled_cells: DataFrame) -> DataFrame:
    """Replicate each seed to every ``tile`` that rated it. Tiles are packed into 64-bit masks until after the join."""
    by_seed = tiled_cells.groupBy(
        F.col("movie_id").alias("seed_id"), F.expr("tile - tile % 64").alias("first")
    )
    tile_masks = by_seed.agg(F.expr("bit_or(1L << int(tile % 64))").alias("bits"))
    exploded = tile_masks.join(seeds.hint("merge"), "seed_id").withColumn(
        "bit", F.explode(F.lit(list(range(64))))
    )
    return exploded.where("bit_get(bits, bit) = 1").select(
        *seeds.columns, F.expr("first + bit").alias("tile")
    )


def _count_cases_distributed(
    train: DataFrame, test: DataFrame, seeds: DataFrame, rec_lists: dict[str, Column]
) -> DataFrame:
    """Compute ``counted_cases`` with joins, for skewed users with too many rows for a single task."""
    relevant_pairs = materialize(
        test.distinct()
        .join(train, train.columns, "left_anti")
        .select(_user_movie_pair())
    )
    eligible_users = relevant_pairs.select("pair.user_id").distinct()
    cases = materialize(
        lookup_join(
            train.toDF("user_id", "seed_id"), eligible_users, "user_id", "left_semi"
        )
    )
    by_seed = cases.groupBy("seed_id").count().join(seeds, "seed_id")
    by_route = by_seed.groupBy("route").agg(F.sum("count").alias("case_count"))
    return by_route.join(
        _count_successes(
            lookup_join(cases, seeds, "seed_id"), relevant_pairs, rec_lists
        ),
        "route",
        "left",
    )


def _count_successes(
    cases: DataFrame, relevant_pairs: DataFrame, rec_lists: dict[str, Column]
) -> DataFrame:
    """Count, by route, the cases in which each recommendation list contains a relevant movie.

    A Bloom filter discards most candidates before any shuffle.
    """
    candidates = cases.withColumn(
        "movie_id", F.explode(F.array_union(*rec_lists.values()))
    )
    in_list_flags = [
        F.array_contains(rec_list, F.col("movie_id")).alias(name)
        for name, rec_list in rec_lists.items()
    ]
    prefiltered = apply_bloom_filter(
        candidates.select("route", "seed_id", _user_movie_pair(), *in_list_flags),
        relevant_pairs,
        "pair",
    )
    return (
        lookup_join(prefiltered, relevant_pairs, "pair", "left_semi", costly=True)
        .groupBy("route", "seed_id", "pair.user_id")
        .agg(*[F.max(name).alias(name) for name in rec_lists])
        .groupBy("route")
        .agg(*[F.count_if(name).alias(name) for name in rec_lists])
    )


def _user_movie_pair() -> Column:
    return F.struct("user_id", "movie_id").alias("pair")
