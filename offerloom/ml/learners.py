"""MLlib estimators bound to named feature columns, and the models they produce."""

import logging
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import Classifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.literals import double_array, quoted
from offerloom.ml.preprocessing import Standardizer
from offerloom.operators.metrics import SCORE

log = logging.getLogger(__name__)

DECISION_THRESHOLD = 0.5

FIT_PARTITIONS_SETTING = "spark.offerloom.fitPartitions"
FIT_PARTITION_STEP = 4
ROWS_PER_FIT_TASK = 125_000
RECOMMENDED_MAX_ROWS_PER_TASK = 1_000_000
FITTING_ROWS_PER_CORE = 3 * ROWS_PER_FIT_TASK

# Declaring two classes avoids a pass over the labels and guarantees a probability for class 1
# even when a fold contains only negative labels.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}

_running_fit_sizes: list[int] = []
_fits_changed = threading.Condition()


def fixed_fit_partitions(spark: SparkSession) -> int | None:
    """Return the partition count configured for all fits, or None if it is unset."""
    configured = spark.conf.get(FIT_PARTITIONS_SETTING, None)
    return None if configured is None else int(configured)


def fit_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for a fit on ``n_rows``, bounding the rows per partition.

    MLlib draws bootstrap samples per partition, so this affects the model just as the seed does.
    Unless configured explicitly, it is derived from the row count, never from the cluster size.
    """
    steps = max(1, -(-n_rows // (FIT_PARTITION_STEP * ROWS_PER_FIT_TASK)))
    return fixed_fit_partitions(spark) or FIT_PARTITION_STEP * steps


def warn_if_too_few_partitions(spark: SparkSession, n_rows: int) -> None:
    """Log a warning if the configured partition count is too low for a fit on ``n_rows``."""
    recommended = -(-n_rows // RECOMMENDED_MAX_ROWS_PER_TASK)
    if recommended > fit_partitions(spark, n_rows):
        log.warning(
            "Set %s to %d or more for %d rows",
            FIT_PARTITIONS_SETTING,
            recommended,
            n_rows,
        )


def repartition_and_sort_for_fit(
    df: DataFrame, features: Sequence[str], *labels: str
) -> DataFrame:
    """Hash-partition into :func:`fit_partitions` partitions and sort each by features and labels.

    MLlib's sampling depends on row order, so this makes the model reproducible across clusters,
    shuffles and task retries. Any subset of the result is also correctly ordered for fitting.
    """
    partition_cols = [name for name in ("customer_id", *features) if name in df.columns]
    partitioned_df = df.repartition(
        fit_partitions(df.sparkSession, df.count()), *partition_cols
    )
    # A single array sort key would give the same order, but be rebuilt for every comparison.
    return partitioned_df.sortWithinPartitions(
        *(F.expr(f"double({quoted(name)})") for name in (*features, *labels))
    )


@contextmanager
def _acquire_fit_slot(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Block a new fit while the running fits have enough rows to saturate all cores.

    A forest caches over a kilobyte per row during training. More concurrency would not improve
    throughput and would spill cached rows to disk. A fit of any size can run alone.
    """
    row_threshold = FITTING_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    with _fits_changed:
        _fits_changed.wait_for(lambda: sum(_running_fit_sizes) < row_threshold)
        _running_fit_sizes.append(n_rows)
    try:
        yield
    finally:
        with _fits_changed:
            _running_fit_sizes.remove(n_rows)
            _fits_changed.notify_all()


@dataclass(frozen=True)
class FittedModel:
    """An MLlib model with its feature columns and optional scaler."""

    model: Model
    features: Sequence[str]
    scaler: Transformer | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add a classifier's ``pred_proba`` for class 1, and ``y_predict``. A tie predicts 0."""
        return (
            self._apply(df)
            .select("_row.*", vector_to_array(F.col("probability"))[1].alias(SCORE))
            .withColumn("y_predict", F.expr(f"int({SCORE} > {DECISION_THRESHOLD})"))
        )

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add a regressor's prediction as the ``predicted`` column."""
        return self._apply(df).selectExpr("_row.*", "prediction AS predicted")

    def impurity_importance(self) -> dict[str, float]:
        """Return a forest's normalized impurity-based importance for each feature."""
        return dict(
            zip(self.features, self.model.featureImportances.toArray().tolist())
        )

    def _apply(self, df: DataFrame) -> DataFrame:
        input_df = df.select(F.struct("*").alias("_row"), *self.features)
        if self.scaler:
            input_df = self.scaler.transform(input_df)
        vector = array_to_vector(double_array(self.features))
        return self.model.transform(input_df.select("_row", vector.alias("features")))


@dataclass(frozen=True)
class Learner:
    """An MLlib estimator with its feature and label columns."""

    estimator: Estimator
    features: Sequence[str]
    label: str
    standardize: bool = False

    def fit(self, df: DataFrame) -> FittedModel:
        """Fit on a materialized DataFrame.

        The sorted rows are cached during the fit so MLlib does not repeat the shuffle on each pass.
        """
        columns = dict.fromkeys([*self.features, self.label])
        sorted_df = (
            repartition_and_sort_for_fit(df, self.features, self.label)
            .select(*columns)
            .persist()
        )
        try:
            return self.fit_in_order(sorted_df)
        finally:
            sorted_df.unpersist()

    def fit_scaler(self, df: DataFrame) -> Transformer | None:
        """Fit the feature scaler, or return None if standardization is disabled."""
        return (
            Standardizer(inputCols=self.features).fit(df) if self.standardize else None
        )

    def fit_in_order(
        self, df: DataFrame, scaler: Transformer | None = None
    ) -> FittedModel:
        """Fit on rows already ordered by :func:`repartition_and_sort_for_fit`, without a shuffle.

        Pass ``scaler`` to reuse the result of :meth:`fit_scaler` for the same rows.
        """
        scaler = scaler or self.fit_scaler(df)
        metadata = _BINARY_LABEL if isinstance(self.estimator, Classifier) else {}
        train_df = (scaler.transform(df) if scaler else df).select(
            array_to_vector(double_array(self.features)).alias("features"),
            F.col(self.label).cast("double").alias("label", metadata=metadata),
        )
        with _acquire_fit_slot(df.sparkSession, df.count()):
            return FittedModel(
                self.estimator.copy().fit(train_df), self.features, scaler
            )
