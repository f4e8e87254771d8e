"""Classification and regression metrics, computed for many models in one aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.numeric import ratio, round_half_even
from offerloom.operators.customers import TEST, TRAIN, in_split

SCORE = "pred_proba"


def positive_probability() -> Column:
    """Derive the probability of class 1 from the predicted class and its probability."""
    return F.expr("if(y_predict = 1, y_max_pred_proba, 1 - y_max_pred_proba)")


def filter_known_outcomes(predictions: DataFrame) -> DataFrame:
    """Keep logged predictions with a known outcome and add their score as ``pred_proba``."""
    return predictions.filter("y_test IN (0, 1)").withColumn(
        SCORE, positive_probability()
    )


def classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, accuracy, and class 1 precision, recall and F1 (0 if undefined)."""
    counts = predictions.groupBy(*group_cols).agg(
        F.expr("count_if(y_test = 0 AND y_predict != 1) AS tn"),
        F.expr("count_if(y_test = 0 AND y_predict = 1) AS fp"),
        F.expr("count_if(y_test = 1 AND y_predict != 1) AS fn"),
        F.expr("count_if(y_test = 1 AND y_predict = 1) AS tp"),
    )
    tn, fp, fn, tp = (F.col(name) for name in ("tn", "fp", "fn", "tp"))
    return counts.select(
        *group_cols,
        ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        tn,
        fp,
        fn,
        tp,
    )


def majority_baseline(examples: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Compute test metrics for always predicting the majority training class (0 on a tie).

    The metrics of a constant prediction follow from four counts per group, so no rows are scored.
    """
    counts = examples.groupBy(group_col).agg(
        *[
            F.count_if(in_split(split) & (F.col(label_col) == label)).alias(
                f"{split}_{label}"
            )
            for split in (TRAIN, TEST)
            for label in (0, 1)
        ]
    )
    n_test = F.expr("test_0 + test_1")
    true_positives = F.expr("prediction * test_1")
    precision = round_half_even(ratio(true_positives, n_test), 4)
    recall = round_half_even(ratio(true_positives, "test_1"), 4)
    f1 = round_half_even(ratio(2 * precision * recall, precision + recall), 4)
    accuracy = round_half_even(
        ratio(F.expr("if(prediction = 1, test_1, test_0)"), n_test), 4
    )
    return (
        counts.filter("train_0 + train_1 > 0 AND test_0 + test_1 > 0")
        .withColumn("prediction", F.expr("int(train_1 > train_0)"))
        .select(
            group_col,
            "prediction",
            precision.alias("baseline_precision"),
            recall.alias("baseline_recall"),
            f1.alias("baseline_f1_score"),
            F.expr("if(test_0 > 0 AND test_1 > 0, 0.5D, 0D) AS baseline_roc_auc"),
            accuracy.alias("baseline_accuracy"),
        )
    )


def residual() -> Column:
    """Return the residual: actual minus predicted."""
    return F.col("actual") - F.col("predicted")


def regression_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute MSE, RMSE and R squared. R squared is null if the actual values are constant."""
    mse = F.avg(residual() * residual())
    variance = F.when(F.min("actual") < F.max("actual"), F.var_pop("actual"))
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, variance)).alias("r2"),
    )
