"""Exact distribution comparisons: normal Q-Q analysis and drift from a baseline period.

Both pre-aggregate to counts per distinct value and rank them within value ranges. This avoids
sorting a feature in a single task, and prevents skew from values that most customers share.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.literals import array_literal
from offerloom.functions.normal import normal_quantile
from offerloom.functions.numeric import equal_width_bin
from offerloom.operators.copies import number_copies
from offerloom.operators.joins import broadcast_if_few_rows
from offerloom.operators.running_totals import value_slices, with_running_totals
from offerloom.sources.storage import materialize

# A value is an outlier if its baseline tail probability, on either side, is below 1 in this many.
OUTLIER_ONE_IN = 100


def qq_points(values: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` and a ``normal_quantile`` to each ``(feature, value)`` row.

    Positions are converted to probabilities using Filliben's estimate of order statistic medians.
    """
    counts = materialize(
        values.groupBy("feature", "value").agg(F.count("*").alias("copies"))
    )
    slices = value_slices(counts, "value")
    ranked = materialize(
        with_running_totals(counts, ["feature"], slices, ["value"], ["copies"])
    )
    probability = F.expr(
        """CASE position WHEN n THEN pow(0.5D, 1 / n) WHEN 1 THEN 1 - pow(0.5D, 1 / n)
           ELSE (position - 0.3175D) / (n + 0.365D) END"""
    )
    return (
        number_copies(ranked)
        .selectExpr(
            "*", "running_copies - copies + copy AS position", "total_copies AS n"
        )
        .withColumn("p", probability)
        .select(
            "feature",
            "position",
            "value",
            normal_quantile("p").alias("normal_quantile"),
        )
    )


def summarize_distributions(points: DataFrame, bins: Column) -> DataFrame:
    """Compute each feature's range, ``bin_counts`` and Q-Q line from stored :func:`qq_points`.

    ``bins`` may depend on ``feature``. A constant feature has zero slope and a null ``r``.
    """
    stddev_product = "stddev_pop(value) * stddev_pop(normal_quantile)"
    feature_stats = points.groupBy("feature").agg(
        F.count("*").alias("n_rows"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.expr("regr_slope(value, normal_quantile) AS slope"),
        F.expr("regr_intercept(value, normal_quantile) AS intercept"),
        F.expr(f"try_divide(covar_pop(value, normal_quantile), {stddev_product}) AS r"),
    )
    feature_stats = broadcast_if_few_rows(feature_stats)
    histograms = (
        points.join(feature_stats, "feature")
        .groupBy(
            "feature",
            equal_width_bin("value", F.col("lo"), F.col("hi"), bins).alias("bin"),
        )
        .count()
        .groupBy("feature")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS filled"))
    )
    bin_counts = F.transform(
        F.sequence(F.lit(0), bins - 1),
        lambda index: F.coalesce(F.col("filled")[index], F.lit(0)),
    )
    return histograms.join(feature_stats, "feature").select(
        *("feature", "n_rows", "lo", "hi"),
        bin_counts.alias("bin_counts"),
        F.expr("if(lo = hi, 0, slope) AS slope"),
        F.expr("if(lo = hi, lo, intercept) AS intercept"),
        F.expr("if(lo = hi, NULL, r) AS r"),
    )


def compute_drift(
    values: DataFrame, period: str, baseline: int, later_periods: Sequence[int]
) -> DataFrame:
    """Measure the drift of each ``feature``'s ``value`` from ``baseline`` in each later period.

    Returns both means, the two-sample Kolmogorov-Smirnov distance and the outlier count.
    """
    counts = materialize(values.groupBy(period, "feature", "value").count())
    is_baseline = F.col(period) == baseline
    comparison_periods = F.when(
        is_baseline, array_literal(later_periods, "bigint")
    ).otherwise(F.array(period))
    aligned_counts = (
        counts.select(
            "*",
            is_baseline.alias("is_baseline"),
            F.explode(comparison_periods).alias("later"),
        )
        .groupBy(F.col("later").alias(period), "feature", "value")
        .agg(
            F.expr("sum(if(is_baseline, 0, count)) AS new"),
            F.expr("sum(if(is_baseline, count, 0)) AS old"),
        )
    )
    slices = value_slices(counts, "value")
    group_cols = [period, "feature"]
    ranked = with_running_totals(
        aligned_counts, group_cols, slices, ["value"], ["new", "old"]
    )
    tail_count = "least(running_old, total_old - running_old + old)"
    return ranked.groupBy(group_cols).agg(
        F.expr(f"sum(value * new) / sum(new) AS {period}_mean"),
        F.expr("sum(value * old) / sum(old) AS baseline_mean"),
        F.expr(
            "max(abs(running_new / total_new - running_old / total_old)) AS ks_distance"
        ),
        F.expr(
            f"sum(if({tail_count} * {OUTLIER_ONE_IN} < total_old, new, 0)) AS n_outliers"
        ),
    )
