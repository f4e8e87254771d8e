"""Jobs that evaluate the offer models using their logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators import curves, metrics, profiling
from offerloom.operators.offers import OFFER_KEY
from offerloom.sources.outputs import OutputFolder
from offerloom.sources.tables import InputTables

_BY_KEY = [OFFER_KEY]


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("prediction_log")


def _read_known_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_known_outcomes(_read_predictions(spark, data_dir))


def _threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(_read_known_outcomes(spark, data_dir), _BY_KEY)


def partitioned_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prediction log partitioned by offer key, adding the completion probability.

    Partitions for keys absent from the log are preserved. Filters on the key use partition pruning.
    """
    out = OutputFolder(spark, output_dir)
    predictions = _read_predictions(spark, data_dir).withColumn(
        "y_positive_pred_proba", metrics.positive_probability()
    )
    out.write("prediction_sets", predictions, partition_by=_BY_KEY, keep_others=True)
    # Spark reads an empty partition value back as null, so restore the empty string.
    return out.read("prediction_sets", predictions.schema).fillna("", _BY_KEY)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per offer key."""
    return metrics.classification_metrics(
        _read_known_outcomes(spark, data_dir), _BY_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per offer key."""
    return curves.roc_auc(_threshold_counts(spark, data_dir), _BY_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per offer key."""
    return curves.roc_curve(_threshold_counts(spark, data_dir), _BY_KEY)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve per offer key, with no-skill baselines."""
    avg_no_skill = curves.mean_no_skill(_read_known_outcomes(spark, data_dir), _BY_KEY)
    points = curves.precision_recall_curve(_threshold_counts(spark, data_dir), _BY_KEY)
    return points.select("*", avg_no_skill.alias("avg_no_skill"))


def optimal_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the decision threshold that maximizes F1 for each offer key."""
    thresholds = curves.optimal_threshold(_threshold_counts(spark, data_dir), _BY_KEY)
    return OutputFolder(spark, output_dir).report("logged_thresholds", thresholds)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and a near-optimal threshold per offer key without shuffling the scores."""
    counts = curves.approx_threshold_counts(
        _read_known_outcomes(spark, data_dir), _BY_KEY
    )
    return (
        curves.curve_summary(counts, _BY_KEY)
        .filter("n_positive > 0 AND n_negative > 0")
        .select(
            OFFER_KEY,
            "n_positive",
            "n_negative",
            "roc_auc",
            F.col("optimal_decision_threshold").alias("threshold"),
        )
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of confidence scores for positive predictions, per offer key."""
    positive_predictions = _read_predictions(spark, data_dir).filter("y_predict = 1")
    return profiling.histogram(positive_predictions, OFFER_KEY, "y_max_pred_proba")
