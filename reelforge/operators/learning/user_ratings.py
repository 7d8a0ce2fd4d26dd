"""Baseline rating predictor with user and movie biases (Koren, 2008).

The prediction is the global mean plus a user bias and a movie bias. The biases minimise the squared error with a
ridge penalty, which shrinks those with few ratings towards zero. They are fitted by alternating updates, each one
join and one aggregation over all ratings, so the model is two tables and scales with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.functions.numbers import or_default
from reelforge.operators.core.joins import lookup_join
from reelforge.runtime import materialize, materialize_and_measure
from reelforge.sources.indexes import Index, keyed_by

# Fallback for the global mean when there are no ratings.
DEFAULT_RATING = 3.0
_LOWEST, _HIGHEST = 0.0, 5.0


@dataclass(frozen=True)
class UserRatingModel(Index):
    """Fitted biases (``user_offset`` and ``movie_offset``) and each movie's unregularised ``movie_mean``."""

    users: DataFrame = keyed_by(None)
    movies: DataFrame = keyed_by(None)
    mean: float

    @classmethod
    def fit(
        cls, cells: DataFrame, shrinkage: float, n_iterations: int
    ) -> UserRatingModel:
        """Fit the model to ``rating_cells``. ``shrinkage`` acts as a pseudo-count of ratings with zero residual."""
        if shrinkage < 0 or n_iterations < 1:
            raise JobError(
                "The model needs at least one sweep, and a shrinkage that is not negative."
            )
        cells, (rating_sum, rating_count) = materialize_and_measure(
            cells, F.sum("rating_sum"), F.sum("rating_count")
        )
        global_mean = rating_sum / rating_count if rating_count else DEFAULT_RATING

        def fit_biases(
            entity: str, other_entity: str, other_biases: DataFrame | None
        ) -> DataFrame:
            df, baseline = cells, F.lit(global_mean)
            if other_biases is not None:
                df = lookup_join(
                    cells, other_biases, f"{other_entity}_id", counts="cells"
                )
                baseline += F.col(f"{other_entity}_offset")
            residual_sum = F.sum(F.col("rating_sum") - F.col("rating_count") * baseline)
            return materialize(
                df.groupBy(f"{entity}_id").agg(
                    (residual_sum / (F.sum("rating_count") + shrinkage)).alias(
                        f"{entity}_offset"
                    ),
                    (F.sum("rating_sum") / F.sum("rating_count")).alias(
                        f"{entity}_mean"
                    ),
                    F.count("*").alias("cells"),
                )
            )

        user_biases = None
        for _ in range(n_iterations):
            movie_biases = fit_biases("movie", "user", user_biases)
            user_biases = fit_biases("user", "movie", movie_biases)
        return cls(
            user_biases.select("user_id", "user_offset"),
            movie_biases.drop("cells"),
            global_mean,
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``baseline_rating`` (the movie's mean rating) and ``predicted_rating``. Unknown ids have zero bias."""
        joined = lookup_join(pairs, self.movies, "movie_id", "left", costly=True)
        joined = lookup_join(joined, self.users, "user_id", "left", costly=True)
        prediction = (
            self.mean + or_default("user_offset", 0.0) + or_default("movie_offset", 0.0)
        )
        return joined.select(
            *pairs.columns,
            or_default("movie_mean", self.mean).alias("baseline_rating"),
            F.least(F.greatest(prediction, F.lit(_LOWEST)), F.lit(_HIGHEST)).alias(
                "predicted_rating"
            ),
        )
