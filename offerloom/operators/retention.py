"""Survival analysis of time to next purchase, with right censoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerloom.operators.events import COMPLETED, TRANSACTION, count_kind, is_kind


def interpurchase_times(events: DataFrame, last_hour: int) -> DataFrame:
    """Compute ``wait_hours`` until the next purchase for each customer and purchase hour.

    With no later purchase, ``returned`` is false and the duration is censored at ``last_hour``.
    ``segment`` is ``oc`` if an offer was completed in the purchase hour, and ``no_oc`` otherwise.
    """
    visits = (
        events.filter(is_kind(TRANSACTION, COMPLETED))
        .groupBy("customer_id", "time")
        .agg(
            count_kind(TRANSACTION).alias("purchases"),
            count_kind(COMPLETED).alias("completions"),
        )
        .filter("purchases > 0")
    )
    next_purchase_time = F.lead("time").over(
        Window.partitionBy("customer_id").orderBy("time")
    )
    return visits.select(
        F.expr("if(completions > 0, 'oc', 'no_oc') AS segment"),
        (F.coalesce(next_purchase_time, F.lit(last_hour)) - F.col("time")).alias(
            "wait_hours"
        ),
        next_purchase_time.isNotNull().alias("returned"),
    )


def kaplan_meier(durations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate each group's survival curve (``still_away``) with Greenwood's standard error.

    Durations are pre-aggregated, so each window partition has one row per distinct ``wait_hours``.
    """
    counts = durations.groupBy(*group_cols, "wait_hours").agg(
        F.count_if("returned").alias("n_returned"),
        F.count_if(~F.col("returned")).alias("n_censored"),
    )
    at_risk = F.col("n_at_risk").cast("double")
    returned = F.col("n_returned")
    by_duration_desc = Window.partitionBy(*group_cols).orderBy(F.desc("wait_hours"))
    by_duration = Window.partitionBy(*group_cols).orderBy("wait_hours")
    survival = F.product(1 - returned / at_risk).over(by_duration)
    greenwood_sum = F.sum(F.try_divide(returned, at_risk * (at_risk - returned))).over(
        by_duration
    )
    return counts.select(
        *group_cols,
        "wait_hours",
        F.sum(returned + F.col("n_censored")).over(by_duration_desc).alias("n_at_risk"),
        "n_returned",
        "n_censored",
    ).withColumns(
        {
            "still_away": survival,
            "std_error": F.nullif(survival, F.lit(0)) * F.sqrt(greenwood_sum),
        }
    )
