"""Target encoding of casts, its diagnostics, and the least-squares baselines built on it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.functions.numbers import percent
from reelforge.operators.core.joins import lookup_join
from reelforge.operators.learning.evaluation import regression_measures
from reelforge.operators.ratings.splits import TEST, TRAIN, select_split
from reelforge.runtime import materialize

# The encoding is flagged as collapsed when more than this percentage of movies fall back to the global mean.
COLLAPSED_PCT = 90
BASELINES = {"cast": ["potential"], "cast_year": ["potential", "year"]}
# Differences below this tolerance are treated as floating-point error.
_EPSILON = 1e-12


def compute_actor_scores(train_df: DataFrame) -> DataFrame:
    """Return each actor's training movie count and ``score``, the unweighted mean of those movies' average ratings."""
    roles_df = train_df.select(
        F.explode(F.array_distinct("cast_list")).alias("actor"), "avg_rating"
    )
    return roles_df.groupBy("actor").agg(
        F.count("*").alias("movie_count"), F.avg("avg_rating").alias("score")
    )


def with_cast_potential(df: DataFrame) -> DataFrame:
    """Add the ``scored_actors`` count and their mean score, ``potential``, to both train and test rows.

    Scores come from the training split only. Movies with no scored actors fall back to the training mean.
    """
    df = materialize(df)
    train_df = select_split(df, TRAIN)
    group_cols = [name for name in df.columns if name != "cast_list"]
    roles_df = df.select(
        *group_cols, F.explode_outer(F.array_distinct("cast_list")).alias("actor")
    )
    return (
        lookup_join(roles_df, compute_actor_scores(train_df), "actor", "left")
        .groupBy(*group_cols)
        .agg(
            F.count("score").cast("int").alias("scored_actors"),
            F.avg("score").alias("potential"),
        )
        .withColumn(
            "potential",
            F.coalesce("potential", train_df.agg(F.avg("avg_rating")).scalar()),
        )
    )


def compute_encoding_diagnostics(encoded_df: DataFrame) -> DataFrame:
    """Compute the spread and coverage of ``potential``, and its correlation with the rating, for each split.

    A much higher correlation in the training split than in the test split indicates target leakage.
    """
    has_variance = [
        F.max(name) - F.min(name) > _EPSILON for name in ("potential", "avg_rating")
    ]
    stddev_product = F.stddev_samp("potential") * F.stddev_samp("avg_rating")
    correlation = F.try_divide(F.covar_samp("potential", "avg_rating"), stddev_product)
    default_pct = percent(F.count_if(F.col("scored_actors") == 0), F.count("*"))
    return encoded_df.groupBy("side").agg(
        F.count("*").alias("movie_count"),
        F.avg("potential").alias("mean_potential"),
        F.stddev_samp("potential").alias("std_potential"),
        F.min("potential").alias("min_potential"),
        F.max("potential").alias("max_potential"),
        F.when(F.least(*has_variance), correlation).alias("correlation"),
        F.count_if(F.col("scored_actors") > 0).alias("covered_count"),
        default_pct.alias("default_pct"),
        (default_pct > COLLAPSED_PCT).alias("collapsed"),
    )


def fit_linear_baselines(encoded_df: DataFrame) -> DataFrame:
    """Fit the ``BASELINES`` by least squares and return one row of coefficients and test metrics per model.

    One pass over the training split computes the means and covariances for both fits; one test pass evaluates both.
    """
    encoded_df = materialize(encoded_df)
    cols = ["potential", "year", "avg_rating"]
    means, covariances = (
        select_split(encoded_df, TRAIN)
        .agg(
            F.array(*map(F.avg, cols)),
            F.array(*[F.array(*[F.covar_pop(a, b) for b in cols]) for a in cols]),
        )
        .first()
    )
    model_structs = []
    for model, features in BASELINES.items():
        coefficients = _solve_least_squares(
            np.array(means, float), np.array(covariances, float), len(features)
        )
        intercept, *slopes = [
            F.lit(value).cast("double")
            for value in [*coefficients, None, None, None][:3]
        ]
        predicted = sum(
            (
                slope * F.col(name)
                for slope, name in zip(slopes, features, strict=False)
            ),
            intercept,
        )
        test_metrics = regression_measures(F.col("avg_rating"), predicted)
        fields = {
            "model": F.lit(model),
            "intercept": intercept,
            "cast_coef": slopes[0],
            "year_coef": slopes[1],
        }
        fields |= {
            name: test_metrics[name] for name in ("mse", "target_variance", "r2")
        }
        model_structs.append(
            F.struct(*[field.alias(name) for name, field in fields.items()])
        )
    return (
        select_split(encoded_df, TEST)
        .agg(F.array(*model_structs).alias("lines"))
        .select(F.inline("lines"))
    )


def _solve_least_squares(
    means: np.ndarray, covariances: np.ndarray, num_features: int
) -> list[float]:
    """Regress the last variable on the first ``num_features``; return intercept and slopes, or ``[]`` if singular."""
    feature_cov = covariances[:num_features, :num_features]
    stddevs = np.sqrt(feature_cov.diagonal())
    if (
        not (stddevs > _EPSILON).all()
        or np.linalg.det(feature_cov / np.outer(stddevs, stddevs)) < _EPSILON
    ):
        return []
    slopes = np.linalg.solve(feature_cov, covariances[:num_features, -1])
    return [float(means[-1] - slopes @ means[:num_features]), *slopes.tolist()]
