"""Train, score, save and load a set of completion models, one per offer key."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerloom.ml.forests import ForestSettings, load_classifier
from offerloom.ml.learners import FittedModel, Learner, warn_if_too_few_partitions
from offerloom.ml.model_store import ModelStore
from offerloom.operators.examples import CANDIDATE_FEATURES, LABEL
from offerloom.operators.offers import OFFER_KEY
from offerloom.session import run_concurrently
from offerloom.sources.schemas import DOUBLE, INT, MODEL_SPECS_SCHEMA, STRING, schema_of
from offerloom.sources.storage import create_local_df, materialize_in_parallel

log = logging.getLogger(__name__)

_SCORES_SCHEMA = schema_of(pred_proba=DOUBLE, y_predict=INT)
_SKIPPED_SCHEMA = schema_of(offer_type_v2=STRING, reason=STRING)


class ModelSpec(NamedTuple):
    """Model specification for one offer key. Ties between offers go to the lower ``priority``."""

    key: str
    priority: int
    features: list[str]


def collect_specs(specs_df: DataFrame) -> list[ModelSpec]:
    """Collect the model specs, one per offer key, deduplicating and validating their features."""
    specs = []
    for key, priority, raw_features in sorted(
        specs_df.select(MODEL_SPECS_SCHEMA.names).collect()
    ):
        features = [name for name in dict.fromkeys(raw_features) if name is not None]
        if unknown := [name for name in features if name not in CANDIDATE_FEATURES]:
            raise ValueError(f"The spec of {key} lists unknown features: {unknown}")
        specs.append(ModelSpec(key, priority, features))
    return specs


def select_model_columns(
    df: DataFrame, specs: Iterable[ModelSpec], *keep_cols: str
) -> DataFrame:
    """Select the customer ID, the offer key, the features in ``specs`` and ``keep_cols``."""
    selected_cols = {
        "customer_id",
        OFFER_KEY,
        *keep_cols,
        *(name for spec in specs for name in spec.features),
    }
    return df.select([name for name in df.columns if name in selected_cols])


@dataclass(frozen=True)
class OfferSlice:
    """The training data for one offer key."""

    spec: ModelSpec
    rows: DataFrame
    n_rows: int
    label: str = LABEL

    def learner(self, settings: ForestSettings) -> Learner:
        """Build a random forest learner that predicts the label from the spec's features."""
        return Learner(settings.classifier(), self.spec.features, self.label)

    def fit(self, settings: ForestSettings) -> FittedModel:
        """Fit a random forest on all rows in this slice."""
        return self.learner(settings).fit(self.rows)


def find_trainable_slices(
    train_df: DataFrame,
    specs: Iterable[ModelSpec],
    min_per_label: int = 1,
    label: str = LABEL,
) -> tuple[list[OfferSlice], dict[str, str]]:
    """Return the trainable slices, largest first, and the skip reason for each remaining key.

    ``train_df`` should be stored partitioned by offer key, so each slice gets partition pruning.
    """
    counts = train_df.groupBy(OFFER_KEY).agg(F.count("*"), F.sum(label)).collect()
    label_counts = {
        key: (n_rows - positives, positives) for key, n_rows, positives in counts
    }
    slices, skipped = [], {}
    for spec in specs:
        negatives, positives = label_counts.get(spec.key, (0, 0))
        if not spec.features:
            skipped[spec.key] = "no features"
        elif min(negatives, positives) < min_per_label:
            skipped[spec.key] = (
                f"{positives} positive and {negatives} negative train rows"
            )
        else:
            offer_df = train_df.filter(F.col(OFFER_KEY) == spec.key)
            warn_if_too_few_partitions(train_df.sparkSession, negatives + positives)
            slices.append(OfferSlice(spec, offer_df, negatives + positives, label))
    for key, reason in skipped.items():
        log.warning("Skipping offer %s: %s", key, reason)
    return sorted(slices, key=lambda offer_slice: -offer_slice.n_rows), skipped


def build_skipped_table(spark: SparkSession, skipped: dict[str, str]) -> DataFrame:
    """Return a DataFrame of skipped offer keys and their reasons."""
    return create_local_df(spark, sorted(skipped.items()), _SKIPPED_SCHEMA)


@dataclass(frozen=True)
class OfferModels:
    """Fitted random forests by offer key, with their specs and any skipped keys."""

    spark: SparkSession
    specs: list[ModelSpec]
    models: dict[str, FittedModel]
    skipped: dict[str, str] = field(default_factory=dict)

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        specs: Iterable[ModelSpec],
        settings: ForestSettings,
        label: str = LABEL,
    ) -> "OfferModels":
        """Fit a random forest for each spec whose training data contains both classes."""
        slices, skipped = find_trainable_slices(train_df, specs, label=label)
        forests = run_concurrently(
            train_df.sparkSession, lambda offer_slice: offer_slice.fit(settings), slices
        )
        models = {
            offer_slice.spec.key: fitted for offer_slice, fitted in zip(slices, forests)
        }
        return cls(
            train_df.sparkSession,
            [offer_slice.spec for offer_slice in slices],
            models,
            skipped,
        )

    def spec_table(self) -> DataFrame:
        """Return the specs of the fitted models as a DataFrame."""
        return create_local_df(self.spark, self.specs, MODEL_SPECS_SCHEMA)

    def score(self, df: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Score each row with the model for its offer key, dropping rows that have no model."""
        return self._score_each(
            lambda key: df.filter(F.col(OFFER_KEY) == key), keep_cols
        )

    def score_with_all(self, df: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Score every row with every model."""
        return self._score_each(
            lambda key: df.withColumn(OFFER_KEY, F.lit(key)), keep_cols
        )

    def _score_each(
        self, get_input_df: Callable[[str], DataFrame], keep_cols: list[str]
    ) -> DataFrame:
        schema = StructType(
            [*get_input_df("").select(*keep_cols, OFFER_KEY).schema, *_SCORES_SCHEMA]
        )
        return materialize_in_parallel(
            self.spark,
            lambda key: self.models[key].score(get_input_df(key)),
            self.models,
            schema,
        )

    def save(
        self,
        path: str,
        metadata: Mapping[str, object] | None = None,
        publish: bool = True,
    ) -> str:
        """Save the models and their specs as a new version in the :class:`ModelStore` at ``path``.

        Any training ``metadata`` is stored with them. Returns the version name.
        """
        store = ModelStore(self.spark, path)
        forests = [
            (spec._asdict(), self.models[spec.key].model) for spec in sorted(self.specs)
        ]
        version = store.add(forests, metadata or {})
        if publish:
            store.publish(version)
        return version

    @staticmethod
    def saved_specs(
        spark: SparkSession, path: str, version: str | None = None
    ) -> dict[str, ModelSpec]:
        """Return a version's specs keyed by model directory. Defaults to the published version."""
        entries = ModelStore(spark, path).index(version).get("forests")
        if entries is None:
            raise FileNotFoundError(f"{path} holds no whole set of offer models")
        return {model_dir: ModelSpec(**entry) for model_dir, entry in entries.items()}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: str | None = None
    ) -> "OfferModels":
        """Load a version written by :meth:`save`. Defaults to the published version."""
        specs_by_dir = cls.saved_specs(spark, path, version)

        def load_forest(model_dir: str) -> tuple[str, FittedModel]:
            forest = load_classifier(f"{path}/{model_dir}")
            return specs_by_dir[model_dir].key, FittedModel(
                forest, specs_by_dir[model_dir].features
            )

        return cls(
            spark,
            list(specs_by_dir.values()),
            dict(run_concurrently(spark, load_forest, specs_by_dir)),
        )
