"""Feature layout shared by training and serving.

Catalog movies and prediction requests are first normalised to the same *film* columns: the numeric
``avg_rating``, ``year``, ``runtime`` and ``cast_size``, and the arrays ``genre_list`` and
``cast_list``. A single layout then vectorises both, which prevents training-serving skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.lists import pieces, tokens
from reelforge.functions.numbers import or_default
from reelforge.functions.text import title_year
from reelforge.operators.catalog.cleaning import DEFAULT_RUNTIME, DEFAULT_YEAR
from reelforge.operators.core.joins import lookup_join
from reelforge.operators.core.ranking import with_row_number
from reelforge.runtime import local_table, materialize, stored_size

NUMERIC, GENRE, STAR = "numeric", "genre", "star"
FEATURES_COL = "features"


def prepare_catalog_films(catalog: DataFrame) -> DataFrame:
    """Derive film columns from a base or enriched catalog, without adding ``avg_rating`` or imputing ``year``."""
    columns = {"year": title_year("title"), "genre_list": tokens("genres")}
    if "cast_names" in catalog.columns:
        columns |= {
            "runtime": or_default("runtime", DEFAULT_RUNTIME),
            "cast_size": F.size(tokens("cast_names")).cast("double"),
            "cast_list": tokens("cast_names"),
        }
    return catalog.select(
        "movie_id",
        "title",
        "genres",
        *[column.alias(name) for name, column in columns.items()],
    )


def prepare_request_films(requests: DataFrame) -> DataFrame:
    """Derive film columns from prediction requests. An explicit ``cast_size`` overrides the cast list length."""
    return requests.withColumns(
        {
            "avg_rating": or_default("user_rating", 0.0),
            "year": or_default("release_year", DEFAULT_YEAR),
            "runtime": or_default("runtime", DEFAULT_RUNTIME),
            "cast_size": or_default(
                F.coalesce("cast_size", F.array_size("cast_names")), 0.0
            ),
            "genre_list": F.coalesce("genres", F.array()),
            "cast_list": F.coalesce("cast_names", F.array()),
        }
    )


def to_prediction_requests(enriched_df: DataFrame) -> DataFrame:
    """Convert catalog movies to the request schema, with integer runtimes and lists split but not cleaned."""
    return enriched_df.select(
        "movie_id",
        title_year("title").alias("release_year"),
        F.col("runtime").try_cast("int").alias("runtime"),
        *[pieces(name).alias(name) for name in ("genres", "cast_names")],
        F.lit(None).cast("int").alias("cast_size"),
        F.lit(None).cast("double").alias("user_rating"),
    )


class Feature(NamedTuple):
    """One element of a feature vector. ``source`` is a numeric feature's column or a binary feature's category."""

    family: str
    name: str
    source: str


@dataclass(frozen=True)
class FeatureLayout:
    """A model's feature order: leading numeric columns, genre flags, trailing numeric columns, star flags."""

    leading: list[str]
    genres: list[str]
    trailing: list[str]
    stars: list[str]

    def features(self) -> list[Feature]:
        """Return the features in vector order."""
        return [
            *[Feature(NUMERIC, name, name) for name in self.leading],
            *[Feature(GENRE, genre, genre) for genre in self.genres],
            *[Feature(NUMERIC, name, name) for name in self.trailing],
            *[
                Feature(STAR, "star_" + actor.replace(" ", "_"), actor)
                for actor in self.stars
            ],
        ]

    def listing(self, spark: SparkSession) -> FeatureListing:
        """Convert this layout to a ``FeatureListing`` for long-format output."""
        return FeatureListing(
            replace(self, genres=[]),
            local_table(spark, zip(self.genres), "genre string"),
        )

    def with_vectors(self, films: DataFrame) -> DataFrame:
        """Add the sparse ``features`` vector. Out-of-vocabulary genres and actors are ignored."""

        def multi_hot_encode(column: str, vocabulary: list[str]) -> list[str]:
            nonlocal films
            if not vocabulary:
                return []
            films = CountVectorizerModel.from_vocabulary(
                vocabulary, column, f"_{column}", binary=True
            ).transform(films)
            return [f"_{column}"]

        input_cols = [
            *self.leading,
            *multi_hot_encode("genre_list", self.genres),
            *self.trailing,
            *multi_hot_encode("cast_list", self.stars),
        ]
        return (
            VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COL)
            .transform(films)
            .drop("_genre_list", "_cast_list")
        )


@dataclass(frozen=True)
class FeatureListing:
    """Lists features in long format, omitting zero flags. Genres are held in a separate DataFrame of any size."""

    layout: FeatureLayout
    genres: DataFrame

    def entries(self, films: DataFrame, *keys: str) -> DataFrame:
        """Return the key columns with ``feature_index``, ``family``, ``feature`` and ``feature_value``."""
        matched_df = self._found(films, keys, self._numbered)
        return matched_df.select(
            *keys,
            F.col("feature_index").cast("int"),
            "source.family",
            "feature",
            "feature_value",
        )

    def named_entries(self, films: DataFrame, key: str) -> DataFrame:
        """Return ``entries`` without indices. Actor names that differ only by space or underscore share a feature."""
        lookup_df = self._table(self.genres.withColumn("feature_index", F.lit(None)), 0)
        entries_df = self._found(films, [key], lookup_df).select(
            key, "source.family", "feature", "feature_value"
        )
        names = [feature.name for feature in self.layout.features()]
        return entries_df if len(set(names)) == len(names) else entries_df.distinct()

    @cached_property
    def _numbered(self) -> DataFrame:
        genres = materialize(self.genres)
        indexed_genres = with_row_number(
            genres, ["genre"], "feature_index", start=len(self.layout.leading)
        )
        return materialize(self._table(indexed_genres, stored_size(genres).rows))

    def _table(self, genres: DataFrame, genre_count: int) -> DataFrame:
        genre_offset = len(self.layout.leading)
        rows = [
            (i + genre_count * (i >= genre_offset), *feature)
            for i, feature in enumerate(self.layout.features())
        ]
        non_genre_df = local_table(
            genres.sparkSession,
            rows,
            "feature_index long, family string, feature string, name string",
        )
        features = non_genre_df.union(
            genres.select("feature_index", F.lit(GENRE), "genre", "genre")
        )
        return features.select(
            "feature_index", "feature", F.struct("family", "name").alias("source")
        )

    def _found(
        self, films: DataFrame, keys: Sequence[str], lookup_df: DataFrame
    ) -> DataFrame:
        def build_entry(family: str, name: Column, value: Column) -> Column:
            source = F.struct(F.lit(family).alias("family"), name.alias("name"))
            return F.struct(source.alias("source"), value.alias("feature_value"))

        def build_flags(family: str, column: str) -> Column:
            return F.transform(
                F.array_distinct(column),
                lambda name: build_entry(family, name, F.lit(1.0)),
            )

        numeric_entries = [
            build_entry(NUMERIC, F.lit(name), F.col(name))
            for name in self.layout.leading + self.layout.trailing
        ]
        star_flags = [build_flags(STAR, "cast_list")] if self.layout.stars else []
        exploded_df = films.select(
            *keys,
            F.inline(
                F.concat(
                    F.array(*numeric_entries),
                    build_flags(GENRE, "genre_list"),
                    *star_flags,
                )
            ),
        )
        return lookup_join(exploded_df, lookup_df, "source")


def find_feature_mismatches(
    training: DataFrame, serving: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return film features whose ``training_value`` and ``serving_value`` differ. Missing flags count as 0."""
    join_keys = training.drop("feature_value").columns
    return (
        training.withColumnRenamed("feature_value", "training_value")
        .join(
            serving.withColumnRenamed("feature_value", "serving_value"),
            join_keys,
            "full",
        )
        .fillna(0.0, ["training_value", "serving_value"])
        .filter(F.abs(F.col("training_value") - F.col("serving_value")) > tolerance)
    )
