"""Random forests and their hyperparameters.

Whenever PySpark 4.1 builds a forest model it also builds a Python wrapper for each tree, because
param discovery evaluates the cached ``trees`` property. This makes thousands of JVM calls, which
threads cannot overlap, and often takes longer than the fit. The subclasses here wrap trees
lazily. They otherwise behave the same and are saved in MLlib's native format.
"""

from dataclasses import dataclass, fields

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.offerloom.forest."


class _LazyTreesMixin:
    @property
    def trees(self) -> list:
        return super().trees


class _ClassificationForest(_LazyTreesMixin, RandomForestClassificationModel):
    pass


class _RegressionForest(_LazyTreesMixin, RandomForestRegressionModel):
    pass


class _ForestClassifier(RandomForestClassifier):
    _create_model = _ClassificationForest


class _ForestRegressor(RandomForestRegressor):
    _create_model = _RegressionForest


def load_classifier(path: str) -> RandomForestClassificationModel:
    """Load a saved random forest classification model."""
    model = _ClassificationForest(
        RandomForestClassificationModel.read()._jread.load(path)
    )
    model._transfer_params_from_java()
    return model


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    num_trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 1
    feature_subset: str = "sqrt"
    max_bins: int = 32
    seed: int = 0

    @classmethod
    def from_session(cls, spark: SparkSession) -> "ForestSettings":
        """The defaults, as changed by settings such as ``spark.offerloom.forest.max_depth``."""
        values = {
            field.name: field.type(
                spark.conf.get(SETTING_PREFIX + field.name, str(field.default))
            )
            for field in fields(cls)
        }
        return cls(**values)

    def classifier(self) -> RandomForestClassifier:
        """Build a random forest classifier that uses Gini impurity."""
        return _ForestClassifier(
            featureSubsetStrategy=self.feature_subset, **self._shared()
        )

    def regressor(self) -> RandomForestRegressor:
        """Build a regressor that uses variance impurity and considers all features per split."""
        return _ForestRegressor(featureSubsetStrategy="all", **self._shared())

    def _shared(self) -> dict[str, int]:
        return {
            "numTrees": self.num_trees,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.max_bins,
            "seed": self.seed,
            # Cache each row's node IDs to avoid sending the partial trees to every task.
            "cacheNodeIds": True,
            "checkpointInterval": -1,
        }
