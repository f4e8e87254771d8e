"""Exploratory analysis jobs that compute campaign and customer statistics for charts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.literals import array_literal
from offerloom.functions.numeric import log_or_zero, round_half_even
from offerloom.ml.customer_models import ORDER_SIZES
from offerloom.operators import activity, distributions, profiling
from offerloom.operators.customers import FEATURES, TRAIN, in_split
from offerloom.operators.events import TRANSACTION, is_kind
from offerloom.operators.joins import broadcast_if_few_rows
from offerloom.plans.campaign import Campaign
from offerloom.sources.outputs import PARQUET, OutputFolder
from offerloom.sources.storage import materialize
from offerloom.sources.tables import InputTables

DEMOGRAPHICS = ("age", "income", "days_registered")
SKETCHED_MEASURES = (
    *DEMOGRAPHICS,
    "transaction_amount",
    "transaction_aos",
    "avg_hrs_bw_transactions",
)
PAIRED_FEATURES = (
    "num_offer_received",
    "transaction_aos",
    "transaction_amount",
    "transaction_cnt",
    "days_registered",
    "income",
)
SEGMENT_DIMENSIONS = (
    "gender",
    "age_quantile_label",
    "income_quantile_label",
    "days_reg_quantile_label",
)

# Maps each response metric to the receipt count column it depends on.
RESPONSES = {
    "avg_offer_received_freq": "num_offer_received",
    "info_view_rate": "num_info_offer_received",
}

# The order size density covers only typical orders, i.e. those below this amount.
LARGE_ORDER_THRESHOLD = 100

LOG_ORDER_SIZE = "log_transaction_aos"
VARIABLES = (*FEATURES, LOG_ORDER_SIZE)
VARIABLE_BINS, LOG_ORDER_SIZE_BINS = 30, 10

DRIFT_DECIMAL_PLACES = 6


def _materialize_train(customers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return materialize(customers_df.filter(in_split(TRAIN)).select(*columns))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every column in the three raw input tables."""
    tables = InputTables(spark, data_dir)
    null_profiles = [
        profiling.null_profile(tables.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("offers", "profiles", "campaign_events")
    ]
    return reduce(DataFrame.unionByName, null_profiles)


def quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact deciles of age, income and tenure on the train split."""
    train_df = Campaign(spark, data_dir).demographics.filter(in_split(TRAIN))
    return profiling.quantile_table(train_df, DEMOGRAPHICS, range(0, 101, 10))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of demographics and spend in one pass over the train split."""
    train_df = (
        Campaign(spark, data_dir, use_catalogue=False)
        .features()
        .filter(in_split(TRAIN))
    )
    return profiling.approx_quantile_table(
        train_df, SKETCHED_MEASURES, range(10, 100, 10)
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin histogram of every encoded feature on the train split."""
    train_df = _materialize_train(Campaign(spark, data_dir).encoded, FEATURES)
    return profiling.histogram(
        profiling.unpivot_features(train_df, FEATURES), "feature", "value"
    )


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of order size on the train split, with and without an offer."""
    train_df = _materialize_train(
        Campaign(spark, data_dir).behaviour(*ORDER_SIZES), ORDER_SIZES
    )
    values_df = profiling.unpivot_features(train_df, ORDER_SIZES).filter(
        F.col("value") < LARGE_ORDER_THRESHOLD
    )
    return profiling.kernel_density(
        values_df, F.sequence(F.lit(0), F.lit(LARGE_ORDER_THRESHOLD))
    )


def response_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of hours between offers and of the informational view rate.

    Each metric is defined only for train customers with at least one corresponding receipt.
    """
    behaviour_df = Campaign(spark, data_dir).logged_behaviour(
        *RESPONSES, *RESPONSES.values()
    )
    masked_cols = {
        name: F.when(F.col(count) > 0, F.col(name)) for name, count in RESPONSES.items()
    }
    train_df = _materialize_train(
        behaviour_df.withColumns(masked_cols), list(RESPONSES)
    )
    return profiling.kernel_density(
        profiling.unpivot_features(train_df, list(RESPONSES))
    )


def pairwise_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10x10 histogram of train customers for each pair of the six main features."""
    encoded_df = Campaign(spark, data_dir, use_catalogue=False).encoded
    return profiling.pairwise_density(
        _materialize_train(encoded_df, PAIRED_FEATURES), PAIRED_FEATURES
    )


def _materialize_variables(campaign: Campaign, names: Sequence[str]) -> DataFrame:
    """Materialize the requested :data:`VARIABLES` for the train split.

    If only ``transaction_cnt`` is requested, it is aggregated directly from the events.
    """
    if unknown := [name for name in names if name not in VARIABLES]:
        raise ValueError(
            f"Unknown variables {unknown}; choose from {', '.join(VARIABLES)}"
        )
    if list(names) == ["transaction_cnt"]:
        grouped_purchases = campaign.events.filter(is_kind(TRANSACTION)).groupBy(
            "customer_id"
        )
        counts_df = grouped_purchases.agg(F.count("*").alias("transaction_cnt"))
        features_df = campaign.customers.join(counts_df, "customer_id", "left").fillna(
            0, list(names)
        )
    else:
        features_df = campaign.encoded.withColumn(
            LOG_ORDER_SIZE, log_or_zero("transaction_aos")
        )
    return _materialize_train(features_df, names)


def normal_qq(
    spark: SparkSession, data_dir: str, variable: str = "transaction_cnt"
) -> DataFrame:
    """Compute normal Q-Q points for a variable's percentiles on the train split."""
    return profiling.normal_qq(
        _materialize_variables(Campaign(spark, data_dir), [variable]), variable
    )


def variable_diagnostics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variables: str | None = None,
) -> DataFrame:
    """Compute each customer variable's histogram and normal Q-Q fit, and write its Q-Q points.

    ``variables`` is a comma-separated subset of the encoded features and ``log_transaction_aos``.
    """
    names = list(dict.fromkeys(variables.split(","))) if variables else VARIABLES
    train_df = _materialize_variables(Campaign(spark, data_dir), names)
    qq_points_df = distributions.qq_points(profiling.unpivot_features(train_df, names))
    published_df = OutputFolder(spark, output_dir).publish(
        "qq_points", qq_points_df, PARQUET
    )
    bins = F.when(F.col("feature") == LOG_ORDER_SIZE, LOG_ORDER_SIZE_BINS).otherwise(
        VARIABLE_BINS
    )
    return distributions.summarize_distributions(published_df, bins).withColumnRenamed(
        "feature", "variable"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's weekly distribution drift, using the first week as baseline.

    Each week's features use only that week's events. They are computed in one pass over the event
    log by replacing ``customer_id`` with a composite ``(customer_id, week)`` key.
    """
    campaign = Campaign(spark, data_dir)
    specs_df = campaign.tables.read("model_specs")
    feature_usage = specs_df.select(
        F.explode(F.array_distinct("features")).alias("feature")
    ).groupBy("feature")
    feature_usage = broadcast_if_few_rows(
        feature_usage.agg(F.count("*").alias("n_models"))
    )

    week_col = F.expr(f"time DIV {activity.HOURS_PER_WEEK}").alias("week")
    weeks = sorted(
        row.week for row in campaign.events.select(week_col).distinct().collect()
    )
    customer_weeks_df = campaign.demographics.withColumn(
        "week", F.explode(array_literal(weeks, "bigint"))
    )
    weekly_campaign = campaign.replacing(
        events=campaign.events.withColumn(
            "customer_id", F.struct("customer_id", week_col)
        ),
        demographics=customer_weeks_df.withColumn(
            "customer_id", F.struct("customer_id", "week")
        ),
    )
    encoded_df = weekly_campaign.encoded.withColumn("week", F.col("customer_id.week"))
    values_df = (
        profiling.unpivot_features(encoded_df, FEATURES, keep=["week"])
        .join(feature_usage, "feature", "left_semi")
        .withColumn("value", round_half_even("value", DRIFT_DECIMAL_PLACES))
    )
    drift_df = distributions.compute_drift(
        values_df, "week", min(weeks, default=0), weeks[1:]
    )
    return drift_df.join(feature_usage, "feature").select(
        "week", "feature", "n_models", *drift_df.columns[2:]
    )


def segment_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offer response and order size across gender, age, income and tenure segments."""
    return activity.segment_response(
        Campaign(spark, data_dir).features(), SEGMENT_DIMENSIONS
    )


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign KPIs: shares of buyers, offer completers and offer-completing purchases."""
    campaign = Campaign(spark, data_dir)
    return activity.campaign_kpis(campaign.events, campaign.customers)


def spend_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on the amounts of offer-completing purchases versus other purchases."""
    return activity.spend_t_test(Campaign(spark, data_dir).events)


def event_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and campaign hour."""
    return activity.event_time_series(Campaign(spark, data_dir).events)


def offer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent offers by offer key, split and hour."""
    campaign = Campaign(spark, data_dir)
    return activity.offer_frequencies(
        campaign.events, campaign.customers, campaign.offers
    )


def receipt_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of offers received."""
    return activity.receipt_count_distribution(Campaign(spark, data_dir).events)


def approx_offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per offer and funnel stage, weekly and overall."""
    return activity.approx_offer_reach(Campaign(spark, data_dir).events)
