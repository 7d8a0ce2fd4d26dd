"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import pandas as pd
import pytest

from reelforge.operators.learning.models import HitClassifier, RatingRegressor
from reelforge.plans.training import train_hit_classifier, train_rating_regressor
from reelforge.runtime import run_concurrently
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    LARGE_TABLE_CONFIG,
    get_spark_session,
    get_sample_data_dir,
    session_settings,
    write_tables,
)


class TrainedModels(NamedTuple):
    """The directory containing both models, and the outputs of their training jobs."""

    folder: str
    hits: pd.DataFrame
    ratings: pd.DataFrame


@pytest.fixture(scope="session")
def spark():
    return get_spark_session()


@pytest.fixture(
    params=[{}, LARGE_TABLE_CONFIG], ids=["small-table plans", "large-table plans"]
)
def either_plan(request, spark):
    """Run a test once with broadcasts and single tiles, and once with salting, slicing and multiple tiles."""
    with session_settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def trained(spark, sample_dir, tmp_path_factory) -> TrainedModels:
    model_dir = str(tmp_path_factory.mktemp("models"))
    model_classes = {
        train_hit_classifier: HitClassifier,
        train_rating_regressor: RatingRegressor,
    }
    jobs = [
        partial(job, spark, sample_dir, model_dir, cls.PRESETS["compact"])
        for job, cls in model_classes.items()
    ]
    return TrainedModels(
        model_dir,
        *[scored_df.toPandas() for scored_df in run_concurrently(spark, *jobs)],
    )
