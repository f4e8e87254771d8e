"""Descriptions of columns: missing values, histograms, densities and quantile tables.

These are the numbers behind the usual exploratory charts. Functions that need a range or a
deviation first read their input twice, so give them a stored table rather than a long plan.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from statistics import NormalDist, linear_regression

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.literals import array_literal, double_array, quoted
from offerloom.functions.numeric import equal_width_bin, ratio, zero_below
from offerloom.operators.joins import broadcast_if_few_rows
from offerloom.operators.moments import compute_moments
from offerloom.operators.quantiles import exact_quantiles
from offerloom.sources.schemas import DOUBLE, INT, STRING, schema_of
from offerloom.sources.storage import create_local_df

MIN_DENSITY = 1e-12
DENSITY_STEPS = 100
QQ_PERCENTS = range(1, 100)
SKETCH_ACCURACY = 10_000

_QUANTILE_SCHEMA = schema_of(feature=STRING, percent=INT, value=DOUBLE)
_QQ_SCHEMA = schema_of(
    percent=INT,
    sample_quantile=DOUBLE,
    normal_quantile=DOUBLE,
    slope=DOUBLE,
    intercept=DOUBLE,
)


def unpivot_features(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``(*keep, feature, value)`` rows, dropping null values."""
    feature = F.get(array_literal(columns, "string"), "position")
    return (
        df.select(*keep, F.posexplode(double_array(columns)).alias("position", "value"))
        .filter(F.col("value").isNotNull())
        .select(*keep, feature.alias("feature"), "value")
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Aggregate to one row per column in one pass. ``{0}`` in ``agg_template`` is the column."""
    structs = ", ".join(
        f"struct({agg_template.format(quoted(name))})" for name in columns
    )
    name = F.get(array_literal(columns, "string"), "position")
    return (
        df.selectExpr(f"array({structs}) AS columns")
        .select(F.posexplode("columns").alias("position", "measures"))
        .select(name.alias("column_name"), "measures.*")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Compute the count and fraction of nulls in each column."""
    agg_template = "count(*) AS n_rows, count_if({0} IS NULL) AS n_null"
    counts = _aggregate_per_column(df, df.columns, agg_template)
    return counts.withColumn("null_share", ratio("n_null", "n_rows"))


def column_constancy(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's non-null count, whether it is constant, and whether it is a string."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    agg_template = (
        "count({0}) AS n_filled, coalesce(min({0}) = max({0}), false) AS is_constant"
    )
    return _aggregate_per_column(df, columns, agg_template).withColumn(
        "is_text", F.col("column_name").isin(string_cols)
    )


def histogram(df: DataFrame, group_col: str, column: str, bins: int = 10) -> DataFrame:
    """Count rows in equal-width bins spanning each group's value range, omitting empty bins."""
    df = df.select(group_col, F.col(column).cast("double").alias("value")).dropna()
    ranges = df.groupBy(group_col).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    return (
        df.join(broadcast_if_few_rows(ranges), group_col)
        .withColumn("bin", equal_width_bin("value", F.col("low"), F.col("high"), bins))
        .groupBy(group_col, "low", "high", "bin")
        .agg(F.count("*").alias("n_rows"))
        .selectExpr(
            quoted(group_col),
            "bin",
            f"low + bin * (high - low) / {bins} AS bin_low",
            f"low + (bin + 1) * (high - low) / {bins} AS bin_high",
            "n_rows",
        )
    )


def pairwise_density(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for each pair of null-free columns, omitting empty cells."""
    stats = compute_moments(df, columns)
    ranges = (
        zip(stats.low.tolist(), stats.high.tolist())
        if stats
        else [(0.0, 0.0)] * len(columns)
    )
    binned = df.select(
        [
            equal_width_bin(name, F.lit(low), F.lit(high), bins).alias(name)
            for name, (low, high) in zip(columns, ranges)
        ]
    )
    cells = [
        F.struct(
            F.lit(feature_a).alias("feature_a"),
            F.lit(feature_b).alias("feature_b"),
            F.col(feature_a).alias("bin_a"),
            F.col(feature_b).alias("bin_b"),
        )
        for feature_a, feature_b in combinations(columns, 2)
    ]
    return (
        binned.select(F.inline(F.array(*cells)))
        .groupBy("feature_a", "feature_b", "bin_a", "bin_b")
        .agg(F.count("*").alias("n_rows"))
    )


def kernel_density(df: DataFrame, grid: Column | None = None) -> DataFrame:
    """Evaluate a Gaussian KDE of ``(feature, value)`` rows at each point of the ``grid`` array.

    The default grid is evenly spaced over the feature's range. The bandwidth follows
    Scott's rule. Constant features produce no rows.
    """
    if grid is None:
        steps = f"sequence(0, {DENSITY_STEPS})"
        grid = F.expr(
            f"transform({steps}, step -> low + step * (high - low) / {DENSITY_STEPS})"
        )
    bandwidths = (
        df.groupBy("feature")
        .agg(
            F.expr("stddev_samp(value) * pow(count(*), -0.2D)").alias("bandwidth"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .filter("low < high")
    )
    distance = F.expr("(x - value) / bandwidth")
    kernel = F.exp(-0.5 * distance * distance) / (
        F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        df.groupBy("feature", "value")
        .agg(F.count("*").alias("n"))
        .join(broadcast_if_few_rows(bandwidths), "feature")
        .withColumn("x", F.explode(grid))
        .groupBy("feature", "x", "bandwidth")
        .agg(
            zero_below(F.sum(kernel * F.col("n")) / F.sum("n"), MIN_DENSITY).alias(
                "density"
            )
        )
    )


def quantile_table(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the exact quantiles of each column as ``(feature, percent, value)`` rows."""
    probabilities = [Fraction(percent, 100) for percent in percents]
    quantiles = exact_quantiles(df, dict.fromkeys(columns, probabilities))
    rows = [
        (name, *point) for name in columns for point in zip(percents, quantiles[name])
    ]
    return create_local_df(df.sparkSession, rows, _QUANTILE_SCHEMA)


def approx_quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate quantiles in one pass with mergeable sketches (rank error <= n / ``accuracy``)."""
    probabilities = [percent / 100 for percent in percents]
    return (
        unpivot_features(df, columns)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", probabilities, accuracy).alias("quantiles"),
        )
        .select(
            "feature", "n_values", F.posexplode("quantiles").alias("position", "value")
        )
        .withColumn("percent", F.get(array_literal(percents, "int"), "position"))
        .select("feature", "percent", "n_values", "value")
    )


def normal_qq(df: DataFrame, column: str) -> DataFrame:
    """Compute normal Q-Q plot points from exact percentiles, with their least-squares fit."""
    probabilities = [Fraction(percent, 100) for percent in QQ_PERCENTS]
    sample = exact_quantiles(df, {column: probabilities})[column]
    if sample[0] is None:
        return create_local_df(df.sparkSession, [], _QQ_SCHEMA)
    theoretical = [NormalDist().inv_cdf(float(p)) for p in probabilities]
    fit = linear_regression(theoretical, sample)
    rows = [
        (*point, fit.slope, fit.intercept)
        for point in zip(QQ_PERCENTS, sample, theoretical)
    ]
    return create_local_df(df.sparkSession, rows, _QQ_SCHEMA)
