"""Labelled training and test data for the hit classifier and rating regressor."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.errors import MissingInputError
from reelforge.operators.catalog.cleaning import DEFAULT_YEAR
from reelforge.operators.catalog.vocabulary import (
    get_distinct_genres,
    get_top_actors,
    model_genres,
)
from reelforge.operators.core.quantiles import fill_with_medians
from reelforge.operators.core.ranking import top_per_group
from reelforge.operators.learning.features import (
    FEATURES_COL,
    FeatureLayout,
    FeatureListing,
    prepare_catalog_films,
)
from reelforge.operators.ratings.labels import Thresholds, hit_thresholds, label_hits
from reelforge.operators.ratings.splits import TRAIN, union_splits
from reelforge.operators.ratings.statistics import rated_movies
from reelforge.runtime import (
    repartition_deterministically,
    materialize,
    run_concurrently,
    stored_size,
)

# Number of most frequent actors encoded as binary features in each model.
CLASSIFIER_STARS = 500
REGRESSOR_STARS = 1000
# Boosting runs a Spark job per tree level, so a small training set is best kept in few partitions.
_SMALL_PARTITION = 8_000
_LARGE_PARTITION = 50_000
_SMALL_PARTITIONS = 8


@dataclass(frozen=True)
class Vocabulary:
    """The genres in the training split and, if cast data is available, the catalog's top actors in rank order."""

    genres: list[str]
    actors: list[str] | None

    def classifier_layout(self) -> FeatureLayout:
        """Return the classifier's layout. ``avg_rating`` leaks part of the label, so test scores are optimistic."""
        return self._layout(["avg_rating", "year"], CLASSIFIER_STARS)

    def regressor_layout(self) -> FeatureLayout:
        """Return the regressor's layout, which uses only metadata available before a film's release."""
        return self._layout(["year"], REGRESSOR_STARS)

    def _layout(self, leading_cols: list[str], max_actors: int) -> FeatureLayout:
        if self.actors is None:
            return FeatureLayout(leading_cols, self.genres, [], [])
        return FeatureLayout(
            leading_cols,
            self.genres,
            ["runtime", "cast_size"],
            self.actors[:max_actors],
        )


@dataclass(frozen=True)
class TrainingSet:
    """Inputs for fitting either model: the materialized training rows, their vocabulary and the hit thresholds."""

    cases: DataFrame
    vocabulary: Vocabulary
    thresholds: Thresholds

    def examples(self, layout: FeatureLayout, label_col: str) -> DataFrame:
        """Return vectors labelled with ``hit`` or ``avg_rating``, materialized because MLlib reads them repeatedly."""
        vectors = layout.with_vectors(label_hits(self.cases, self.thresholds))
        return materialize(
            vectors.select(FEATURES_COL, F.col(label_col).cast("double").alias("label"))
        )


@dataclass(frozen=True)
class TrainingData:
    """Catalog films and per-movie rating statistics for each split. Downstream steps never read the raw ratings."""

    films: DataFrame
    train_stats: DataFrame
    test_stats: DataFrame

    @classmethod
    def prepare(
        cls, catalog: DataFrame, ratings: DataFrame, holdout: DataFrame | None = None
    ) -> TrainingData:
        """Parse the catalog and aggregate each split once. Missing years are imputed with the catalog-wide median."""

        def prepare_films() -> DataFrame:
            return fill_with_medians(
                materialize(prepare_catalog_films(catalog)), ["year"], DEFAULT_YEAR
            )

        splits = [ratings] if holdout is None else [ratings, holdout]
        films, train_stats, *test_stats = run_concurrently(
            catalog.sparkSession,
            prepare_films,
            *[partial(materialize, rated_movies(split)) for split in splits],
        )
        return cls(
            films, train_stats, test_stats[0] if test_stats else train_stats.limit(0)
        )

    def train_cases(self) -> DataFrame:
        """Return the films rated in the training split, with that split's ``avg_rating`` and ``rating_count``."""
        return self._train_cases

    def test_cases(self) -> DataFrame:
        """Return the films rated in the holdout split, with that split's ``avg_rating`` and ``rating_count``."""
        return self._test_cases

    @cached_property
    def _train_cases(self) -> DataFrame:
        return self._rated_films(self.train_stats)

    @cached_property
    def _test_cases(self) -> DataFrame:
        return self._rated_films(self.test_stats)

    def _rated_films(self, stats: DataFrame) -> DataFrame:
        """Join films to ``stats`` and materialize, so downstream steps do not each rebroadcast a row per movie."""
        return materialize(self.films.join(stats.hint("merge"), "movie_id"))

    def cases(self) -> DataFrame:
        """Union the training and test rows, with ``side`` identifying the split."""
        return union_splits(self.train_cases(), self.test_cases())

    def vocabulary(self) -> Vocabulary:
        """Build the genre and actor vocabulary. Names are collected to the driver because the model stores them."""

        def collect_genres() -> list[str]:
            return [
                row.genre
                for row in model_genres(
                    get_distinct_genres(self.train_cases(), "genre_list")
                )
            ]

        return Vocabulary(
            *run_concurrently(self.films.sparkSession, collect_genres, self._top_actors)
        )

    def listing(
        self, layout_fn: Callable[[Vocabulary], FeatureLayout]
    ) -> FeatureListing:
        """Build a feature listing for a ``Vocabulary`` layout without collecting the genres to the driver."""
        base_layout = layout_fn(Vocabulary([], self._top_actors()))
        return FeatureListing(
            base_layout, get_distinct_genres(self.train_cases(), "genre_list")
        )

    def _top_actors(self) -> list[str] | None:
        if "cast_list" not in self.films.columns:
            return None
        return [
            row.actor
            for row in sorted(
                get_top_actors(self.films, "cast_list", REGRESSOR_STARS).collect()
            )
        ]

    def training_set(self) -> TrainingSet:
        """Build the training set, partitioned deterministically so that training is reproducible."""
        size = stored_size(self.train_stats).rows
        partitions = max(
            min(math.ceil(size / _SMALL_PARTITION), _SMALL_PARTITIONS),
            math.ceil(size / _LARGE_PARTITION),
        )
        train_df, vocabulary, thresholds = run_concurrently(
            self.films.sparkSession,
            partial(
                materialize,
                repartition_deterministically(
                    self.train_cases().drop("title", "genres"), "movie_id", partitions
                ),
            ),
            self.vocabulary,
            partial(hit_thresholds, self.train_stats),
        )
        if not stored_size(train_df).rows:
            raise MissingInputError(
                "No movie of the catalog is rated, so there is nothing to train on."
            )
        return TrainingSet(train_df, vocabulary, thresholds)

    def title_lookup(self) -> DataFrame:
        """Build the title lookup table saved with a model, flagging ``deduplicate_titles`` rows as ``preferred``."""
        preferred = deduplicate_titles(self.cases()).select(
            "side", "movie_id", F.lit(True).alias("preferred")
        )
        return (
            self.cases()
            .withColumnRenamed("year", "filled_year")
            .select(
                "side",
                "movie_id",
                "title",
                "filled_year",
                "genres",
                "avg_rating",
                "rating_count",
            )
            .join(preferred, ["side", "movie_id"], "left")
            .fillna({"preferred": False})
        )


def compute_split_stats(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Compute each rated movie's mean rating and rating count per split, with ``side`` identifying the split."""
    return union_splits(rated_movies(ratings), rated_movies(holdout))


def deduplicate_titles(rated_films: DataFrame) -> DataFrame:
    """Keep the most-rated row per exact title, breaking ties by lowest ``movie_id``, then training split first."""
    return top_per_group(
        rated_films,
        ["title"],
        [F.desc("rating_count"), "movie_id", F.col("side") != TRAIN],
        1,
    )
