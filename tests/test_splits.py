"""Tests for the guarantees of random splits and approximate statistics."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.operators.ratings.splits import select_split, split_rows, split_users
from reelforge.plans.ratings import (
    approx_hit_thresholds,
    approx_split_audience,
    split_by_user,
    split_dataset,
)
from reelforge.sources.dataset import Dataset
from tests.support import assert_rows, read_report, run_duckdb_query, write_tables


def test_row_split_has_exact_size_and_is_unbiased_across_groups(spark, sample_dir):
    ratings_df = Dataset(spark, sample_dir).ratings
    split = split_rows(ratings_df).toPandas().eval("is_test = side == 'test'")
    assert split["is_test"].sum() == math.ceil(ratings_df.count() / 5)
    for group_key in (
        "user_id",
        "movie_id",
        "rating",
        pd.to_datetime(split["rated_at"], unit="s").dt.year,
    ):
        large_groups = (
            split.groupby(group_key)["is_test"]
            .agg(rows="size", tests="sum")
            .query("rows >= 100")
        )
        assert (
            (large_groups.tests - large_groups.rows / 5).abs()
            <= 3 * large_groups.rows**0.5
        ).all()


def test_row_split_depends_on_seed_but_not_row_order(spark, odd_dir):
    ratings_df = Dataset(spark, odd_dir).ratings
    split = split_rows(ratings_df).collect()
    assert_rows(
        split_rows(ratings_df.orderBy(F.desc("rated_at")).repartition(5)), split
    )
    assert set(split_rows(ratings_df, seed=1).collect()) != set(split)


def test_row_split_assigns_duplicates_independently(spark):
    df = spark.range(45_000).select(
        F.greatest(F.col("id") - 35_000, F.lit(0)).alias("user_id")
    )
    split = split_rows(df).toPandas()
    assert (len(split), (split.side == "test").sum()) == (45_000, 9_000)
    assert len(split.query("user_id == 0 and side == 'test'")) == pytest.approx(
        7_000, abs=200
    )


def test_row_split_numbers_and_checkpoints_only_duplicate_rows(spark, monkeypatch):
    input_df = spark.range(50_000).selectExpr(
        "greatest(id, 99) AS user_id", "id div 100 AS movie_id"
    )
    df_class, checkpointed = type(input_df), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed.append(checkpoint(df)) or checkpointed[-1],
    )
    split_df = split_rows(input_df)
    assert max(df.count() for df in checkpointed) < 2_000

    row_number_expr = (
        "bigint(row_number() OVER (PARTITION BY user_id, movie_id ORDER BY user_id))"
    )
    expected_df = (
        input_df.selectExpr("*", f"xxhash64(42, *, {row_number_expr}) AS draw")
        .orderBy("draw")
        .limit(10_000)
    )
    assert_rows(select_split(split_df, "test"), expected_df.drop("draw").collect())


def test_split_writes_output_and_overwrites_on_rerun(spark, odd_dir, tmp_path):
    split_dataset(spark, odd_dir, str(tmp_path), test_share=0.5)
    split_df = split_dataset(spark, odd_dir, str(tmp_path))
    source = Dataset(spark, odd_dir)
    output = Dataset(spark, tmp_path)
    assert_rows(output.ratings.union(output.holdout), source.ratings.collect())
    assert_rows(output.holdout, select_split(split_df, "test").collect())
    assert_rows(output.movies, source.movies.collect())

    report = read_report(tmp_path, "split_report")
    assert report["sides"]["test_rows"] == math.ceil(report["input"]["rating_rows"] / 5)


def test_split_refuses_to_overwrite_input(spark, odd_dir):
    with pytest.raises(JobError, match="folder of its own"):
        split_dataset(spark, odd_dir, f"file://{odd_dir}/")


def test_user_split_assigns_each_user_to_one_stable_split(spark, sample_dir):
    users = (
        split_by_user(spark, sample_dir)
        .select("user_id", "side")
        .distinct()
        .toPandas()
        .sort_values("user_id")
    )
    assert users["user_id"].is_unique
    for subset in (users, users[: len(users) // 2], users[len(users) // 2 :]):
        assert abs((subset.side == "train").sum() - 0.8 * len(subset)) <= 2 * math.sqrt(
            len(subset)
        )
    sample_users_df = spark.createDataFrame(users[["user_id"]].head(50))
    assert_rows(split_users(sample_users_df), users.head(50).itertuples(index=False))


def test_approx_audience_counts_are_within_five_percent(spark, tmp_path):
    train = [(user_id, user_id % 1000) for user_id in range(200_000)]
    test = [(user_id, user_id % 3000) for user_id in range(150_000, 250_000)]
    audience_df = approx_split_audience(
        spark, write_tables(tmp_path, ratings=train, holdout_ratings=test)
    )
    expected = {
        "train": (200_000, 200_000, 1000),
        "test": (100_000, 100_000, 3000),
        "all": (300_000, 250_000, 3000),
    }
    for split_name, row_count, *estimates in audience_df.collect():
        assert row_count == expected[split_name][0]
        assert estimates == pytest.approx(expected.pop(split_name)[1:], rel=0.05)
    assert not expected


def test_empty_split_has_zero_audience_counts(spark, tmp_path):
    audience_df = approx_split_audience(
        spark, write_tables(tmp_path, ratings=[(1, 2)], holdout_ratings=[])
    )
    assert_rows(audience_df, [("train", 1, 1, 1), ("test", 0, 0, 0), ("all", 1, 1, 1)])


def test_approx_thresholds_are_within_one_percent_of_median_rank(spark, sample_dir):
    stats = run_duckdb_query(
        "SELECT avg(rating), count(*) FROM ratings WHERE rating NOTNULL GROUP BY movie_id",
        sample_dir,
    )
    movie_count, *estimates = approx_hit_thresholds(spark, sample_dir).first()
    assert movie_count == len(stats)
    for (_, values), estimate in zip(stats.items(), estimates, strict=True):
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= 0.51 * movie_count + 1
        )
