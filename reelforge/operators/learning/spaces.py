"""Scaled feature spaces for clustering and projecting the catalog."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.lists import token_set
from reelforge.functions.text import title_year
from reelforge.operators.catalog.cleaning import with_enrichment
from reelforge.operators.catalog.vocabulary import get_top_genres, model_genres
from reelforge.operators.core.quantiles import fill_with_medians
from reelforge.operators.learning.features import GENRE, NUMERIC, FEATURES_COL
from reelforge.operators.ratings.statistics import NEUTRAL_RATING, with_rating_stats
from reelforge.runtime import (
    materialize,
    run_concurrently,
    repartition_across_cluster,
    stored_size,
)


class Dimension(NamedTuple):
    """A non-constant feature with the mean and population variance of its scaled values."""

    name: str
    mean: float
    variance: float


@dataclass(frozen=True)
class FeatureSpace:
    """Movies with small dense ``raw`` and ``scaled`` arrays in ``names`` order: numeric features, then genres.

    ``varying`` maps the index of each non-constant feature to its statistics. If ``genre_counts`` is set,
    ``all_genres`` is also multi-hot encoded. The number of genres is unbounded, so that encoding is sparse.
    """

    movies: DataFrame
    size: int
    names: list[str]
    numeric_count: int
    varying: dict[int, Dimension]
    genre_counts: DataFrame | None = None

    @cached_property
    def dimensions(self) -> list[Dimension]:
        """The dimensions of ``with_vectors``. Genres are collected because fitted models store a value for each."""
        counts = [] if self.genre_counts is None else model_genres(self.genre_counts)
        freqs = {
            genre: count / self.size for genre, count in counts if count < self.size
        }
        return [
            *self.varying.values(),
            *[Dimension(genre, freq, freq - freq**2) for genre, freq in freqs.items()],
        ]

    def with_vectors(self) -> DataFrame:
        """Return the movies with ``dimensions`` assembled into a feature vector, sparse when most flags are 0."""
        movies, cols = self.movies, []
        if self.varying:
            dense_vector = array_to_vector(
                F.array(*[F.col("scaled")[index] for index in self.varying])
            )
            size_hint = VectorSizeHint(
                inputCol="_dense", size=len(self.varying), handleInvalid="optimistic"
            )
            movies = size_hint.transform(movies.withColumn("_dense", dense_vector))
            cols.append("_dense")
        if genres := [
            dimension.name for dimension in self.dimensions[len(self.varying) :]
        ]:
            movies = CountVectorizerModel.from_vocabulary(
                genres, "all_genres", "_flags"
            ).transform(movies)
            cols.append("_flags")
        return (
            VectorAssembler(inputCols=cols, outputCol=FEATURES_COL)
            .transform(movies)
            .drop(*cols)
            if cols
            else movies
        )

    def entries(self) -> DataFrame:
        """Unpivot to movie_id, family, feature, raw_value and scaled_value, omitting unset sparse flags."""
        dense = self.movies.select(
            "movie_id", "scaled", F.posexplode("raw").alias("position", "raw_value")
        ).select(
            "movie_id",
            F.when(F.col("position") < self.numeric_count, NUMERIC)
            .otherwise(GENRE)
            .alias("family"),
            F.lit(self.names)[F.col("position")].alias("feature"),
            "raw_value",
            F.col("scaled")[F.col("position")].alias("scaled_value"),
        )
        if self.genre_counts is None:
            return dense
        # Safe to collect: the genres shared by all movies are a subset of any single movie's genres.
        constant_genres = [
            row.genre
            for row in self.genre_counts.filter(F.col("count") == self.size).collect()
        ]
        flags = self.movies.select(
            "movie_id",
            F.lit(GENRE).alias("family"),
            F.explode("all_genres").alias("genre"),
        )
        return dense.union(
            flags.select(
                "*", F.lit(1.0), (~F.col("genre").isin(constant_genres)).cast("double")
            )
        )


def min_max_scaling() -> tuple[Column, Column]:
    """Return the offset and scale aggregates over ``value`` that rescale a feature to [0, 1]."""
    return F.min("value"), F.max("value") - F.min("value")


def standard_scaling() -> tuple[Column, Column]:
    """Return the offset and scale aggregates over ``value`` that give zero mean and unit population variance."""
    return F.avg("value"), F.stddev_pop("value")


def build_scaled_space(
    movies: DataFrame,
    numeric: dict[str, Column],
    genres: dict[str, str],
    scaling: tuple[Column, Column],
) -> FeatureSpace:
    """Scale the named numeric features and genre flags derived from ``all_genres``. Constant features become 0.

    MLlib's scalers differ: MinMaxScaler maps constants to 0.5 and StandardScaler uses the sample standard deviation.
    """
    values = [
        *numeric.values(),
        *[F.array_contains("all_genres", genre) for genre in genres.values()],
    ]
    raw_array = F.array(*[value.cast("double") for value in values])
    raw = materialize(movies.withColumn("raw", raw_array))
    feature_stats = (
        raw.select(F.posexplode("raw").alias("position", "value"))
        .groupBy("position")
        .agg(
            *scaling,
            F.avg("value"),
            F.var_pop("value"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter("varies")
        .collect()
    )
    names = [*numeric, *genres]
    scaled = [F.lit(0.0)] * len(values)
    varying = {}
    for index, offset, scale, mean, variance, _ in sorted(feature_stats):
        scaled[index] = (F.col("raw")[index] - offset) / scale
        varying[index] = Dimension(
            names[index], (mean - offset) / scale, variance / scale**2
        )
    return FeatureSpace(
        raw.withColumn("scaled", F.array(*scaled)),
        stored_size(raw).rows,
        names,
        len(numeric),
        varying,
    )


def build_catalog_features(
    movies: DataFrame, enriched: DataFrame | None, ratings: DataFrame | None
) -> DataFrame:
    """Return the full catalog with year, runtime, cast size, rating stats and ``all_genres``, without imputation."""
    return _parse_movie_metadata(
        with_rating_stats(with_enrichment(movies, enriched), ratings)
    )


def _parse_movie_metadata(movies: DataFrame) -> DataFrame:
    parsed = {
        "year": title_year("title"),
        "all_genres": token_set("genres", "provider_genres"),
    }
    return materialize(
        repartition_across_cluster(movies, "movie_id")
        .withColumns(parsed)
        .drop("provider_genres", "cast_names")
    )


def build_clustering_space(catalog: DataFrame) -> FeatureSpace:
    """Build a min-max scaled space of five numeric features and all genres from ``build_catalog_features`` output."""
    genre_counts = (
        catalog.select(F.explode("all_genres").alias("genre")).groupBy("genre").count()
    )
    imputed, genre_counts = run_concurrently(
        catalog.sparkSession,
        partial(fill_with_medians, catalog, ["year", "runtime"], 0.0),
        partial(materialize, genre_counts),
    )
    numeric_features = {
        name: F.col(name) for name in ("year", "avg_rating", "runtime", "cast_size")
    }
    numeric_features["log_count"] = F.log1p("rating_count")
    return replace(
        build_scaled_space(imputed, numeric_features, {}, min_max_scaling()),
        genre_counts=genre_counts,
    )


def build_projection_space(
    enriched: DataFrame, ratings: DataFrame | None
) -> FeatureSpace:
    """Build a z-score scaled space of four numeric features and the top genres from the enriched movies."""
    catalog = _parse_movie_metadata(
        with_rating_stats(enriched, ratings, unrated=NEUTRAL_RATING)
    )
    imputed, top_genres = run_concurrently(
        catalog.sparkSession,
        partial(fill_with_medians, catalog, ["year", "runtime"], 0.0),
        get_top_genres(catalog, "all_genres").filter("kept").collect,
    )
    numeric_features = {name: F.col(name) for name in ("avg_rating", "runtime", "year")}
    numeric_features["log_rating_count"] = F.log1p("rating_count")
    genre_flags = {f"genre_{row.genre}": row.genre for row in sorted(top_genres)}
    return build_scaled_space(
        imputed, numeric_features, genre_flags, standard_scaling()
    )
