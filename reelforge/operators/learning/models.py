"""Gradient-boosted tree models for hit classification and rating regression, saved with their feature layout."""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar, Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.errors import JobError, MissingInputError
from reelforge.operators.core.ranking import top_overall
from reelforge.operators.learning.features import (
    GENRE,
    STAR,
    FEATURES_COL,
    FeatureLayout,
)
from reelforge.operators.learning.training_data import TrainingSet
from reelforge.operators.ratings.labels import Thresholds
from reelforge.runtime import local_table, run_concurrently
from reelforge.sources import files
from reelforge.sources.releases import resolve_release_path

_MANIFEST = "model.json"
_LOOKUP = "lookup.parquet"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a gradient-boosted tree ensemble."""

    trees: int
    depth: int
    rate: float
    row_share: float = 0.8
    features_per_split: str = "sqrt"
    min_leaf_rows: int = 1
    seed: int = 42

    def as_params(self) -> dict:
        """Return the settings keyed by MLlib parameter name."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "stepSize": self.rate,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": self.features_per_split,
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
        }


def _compact_tree_settings(trees: int, depth: int, rate: float) -> TreeSettings:
    """Return settings suited to a small ensemble: no row or feature subsampling, and a larger minimum leaf size."""
    return TreeSettings(trees, depth, rate, 1.0, "all", min_leaf_rows=8)


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble and its feature layout, saved together in the ``NAME`` directory."""

    NAME: ClassVar[str]
    TREES: ClassVar[type]
    # ``full`` is the default, sized for release. ``compact`` (few trees, high learning rate) trains in seconds.
    PRESETS: ClassVar[dict[str, TreeSettings]]

    trees: GBTClassificationModel | GBTRegressionModel
    layout: FeatureLayout
    thresholds: Thresholds | None = None

    def save(
        self, spark: SparkSession, model_dir: str, lookup: DataFrame | None = None
    ) -> None:
        """Save the model and an optional title lookup table. The previous version is served until all writes finish."""
        if resolve_release_path(spark, model_dir) != model_dir:
            raise JobError(
                f"{model_dir} serves validated releases; train into another folder, or refresh this one."
            )
        version = uuid.uuid4().hex
        version_dir = files.join_path(model_dir, self.NAME, version)
        writes = [
            partial(self.trees.write().save, files.join_path(version_dir, "trees"))
        ]
        if lookup is not None:
            writes.append(
                partial(lookup.write.parquet, files.join_path(version_dir, _LOOKUP))
            )
        run_concurrently(spark, *writes)
        manifest = {
            "version": version,
            "layout": asdict(self.layout),
            "thresholds": self.thresholds,
        }
        files.replace_json(
            spark, files.join_path(model_dir, self.NAME, _MANIFEST), manifest
        )

    @classmethod
    def is_saved(cls, spark: SparkSession, model_dir: str) -> bool:
        """Return whether a saved model of this type is available in ``model_dir``."""
        return files.exists(
            spark,
            files.join_path(
                resolve_release_path(spark, model_dir), cls.NAME, _MANIFEST
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model, its feature layout and its thresholds from ``model_dir``."""
        version_dir, manifest = cls._served(spark, model_dir)
        trees = (
            cls.TREES.read().session(spark).load(files.join_path(version_dir, "trees"))
        )
        thresholds = (
            Thresholds(*manifest["thresholds"]) if manifest["thresholds"] else None
        )
        return cls(trees, FeatureLayout(**manifest["layout"]), thresholds)

    @classmethod
    def load_lookup(cls, spark: SparkSession, model_dir: str) -> DataFrame:
        """Load the title lookup table saved with the model."""
        path = files.join_path(cls._served(spark, model_dir)[0], _LOOKUP)
        if not files.exists(spark, path):
            raise MissingInputError(
                f"No {cls.NAME} with a lookup table is saved in {model_dir}; train one first."
            )
        return spark.read.parquet(path)

    @classmethod
    def _served(cls, spark: SparkSession, model_dir: str) -> tuple[str, dict]:
        """Return the active version's directory and manifest. All loads use this, so none skips release resolution."""
        model_root = files.join_path(resolve_release_path(spark, model_dir), cls.NAME)
        if not files.exists(spark, files.join_path(model_root, _MANIFEST)):
            raise MissingInputError(
                f"No {cls.NAME} is saved in {model_dir}; train one first."
            )
        manifest = files.read_json(spark, files.join_path(model_root, _MANIFEST))
        return files.join_path(model_root, manifest["version"]), manifest

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return normalised feature importances with columns family, feature and importance."""
        scores = self.trees.featureImportances.toArray().tolist()
        feature_scores = zip(self.layout.features(), scores, strict=True)
        rows = [
            (feature.family, feature.name, score) for feature, score in feature_scores
        ]
        importances_df = local_table(
            spark, rows, "family string, feature string, importance double"
        )
        return importances_df.groupBy("family", "feature").agg(
            F.sum("importance").alias("importance")
        )


class HitClassifier(TreeModel):
    """Predicts whether a film is a hit."""

    NAME = "classifier"
    TREES = GBTClassificationModel
    PRESETS = {
        "full": TreeSettings(trees=1000, depth=9, rate=0.05),
        "compact": _compact_tree_settings(trees=6, depth=4, rate=0.3),
    }

    @classmethod
    def fit(cls, training_set: TrainingSet, settings: TreeSettings) -> Self:
        """Fit the classifier on hit labels derived from the training split's medians."""
        layout = training_set.vocabulary.classifier_layout()
        examples = training_set.examples(layout, "hit")
        return cls(
            GBTClassifier(**settings.as_params()).fit(examples),
            layout,
            training_set.thresholds,
        )

    def score(self, films: DataFrame) -> DataFrame:
        """Add the predicted hit probability as ``probability``."""
        params = {
            self.trees.probabilityCol: "_chances",
            self.trees.rawPredictionCol: "",
            self.trees.predictionCol: "",
        }
        scored = self.trees.transform(self.layout.with_vectors(films), params)
        return scored.withColumn("probability", vector_to_array("_chances")[1]).drop(
            "_chances", FEATURES_COL
        )


class RatingRegressor(TreeModel):
    """Predicts a film's mean rating from its metadata."""

    NAME = "regressor"
    TREES = GBTRegressionModel
    PRESETS = {
        "full": TreeSettings(trees=2000, depth=6, rate=0.01, min_leaf_rows=4),
        "compact": _compact_tree_settings(trees=8, depth=3, rate=0.5),
    }

    @classmethod
    def fit(cls, training_set: TrainingSet, settings: TreeSettings) -> Self:
        """Fit the regressor on the training split's mean ratings using squared loss."""
        layout = training_set.vocabulary.regressor_layout()
        examples = training_set.examples(layout, "avg_rating")
        return cls(GBTRegressor(**settings.as_params()).fit(examples), layout)

    def score(self, films: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, unclipped and unrounded."""
        params = {self.trees.predictionCol: "predicted_rating"}
        return self.trees.transform(self.layout.with_vectors(films), params).drop(
            FEATURES_COL
        )


def top_features(importances: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` features by importance, ranked in ``feature_rank``."""
    return top_overall(
        importances, [F.desc("importance"), "feature", "family"], k, "feature_rank"
    )


def top_feature_groups(importances: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` groups by total importance. Groups are ``Stars``, ``Genre`` and each numeric feature."""
    flag_groups = {STAR: "Stars", GENRE: "Genre"}
    group = F.coalesce(
        *[
            F.when(F.col("family") == family, name)
            for family, name in flag_groups.items()
        ],
        "feature",
    )
    default_rows = [(name, 0.0) for name in flag_groups.values()]
    totals = (
        local_table(
            importances.sparkSession,
            default_rows,
            "feature_group string, importance double",
        )
        .union(importances.select(group, "importance"))
        .groupBy("feature_group")
        .agg(F.sum("importance").alias("importance"))
    )
    return top_overall(totals, [F.desc("importance"), "feature_group"], k, "group_rank")
