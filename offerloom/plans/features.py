"""Jobs that build the customer feature table, individual feature groups and model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.ml.preprocessing import (
    CategoryEncoder,
    ConstantColumnDropper,
    DemographicImputer,
    Standardizer,
)
from offerloom.operators import customers
from offerloom.operators import feature_history as history
from offerloom.operators.customers import FEATURES, TRAIN, in_split
from offerloom.operators.profiling import column_constancy
from offerloom.plans import stages
from offerloom.plans.campaign import Campaign
from offerloom.session import run_concurrently
from offerloom.sources.outputs import PARQUET, OutputFolder
from offerloom.sources.schemas import IMPUTATION_FLAGS
from offerloom.sources.storage import materialize

_DEFAULT_CATEGORICAL_COLUMNS = (
    "gender,age_quantile_label,income_quantile_label,days_reg_quantile_label,join_month"
)


def customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expiry_tolerance: int | None = None,
) -> DataFrame:
    """Build the engagement mart and derive lifetime features for train and test customers.

    If ``expiry_tolerance`` is set, completions more than that many hours after expiry are not
    attributed to a receipt or view.
    """
    campaign = Campaign(spark, data_dir, expiry_tolerance=expiry_tolerance)
    out = OutputFolder(spark, output_dir)
    independent_steps = [
        lambda: stages.store_engagement_mart(campaign, out),
        lambda: campaign.demographics,
    ]
    run_concurrently(spark, lambda step: step(), independent_steps)
    return stages.build_customer_features(campaign, out)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode customer features as the 47 numeric columns available to the models."""
    return Campaign(spark, data_dir).encoded


def fit_category_encoders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: str = _DEFAULT_CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Fit ordinal and one-hot encoders on the train split and apply them to all customers.

    ``columns`` is a comma-separated list of demographic columns; ``join_month`` is the registration
    month. Categories seen only in the test split get a null code and are written to
    ``unseen_categories``.
    """
    customers_df = Campaign(spark, data_dir).demographics.replace(
        "O", customers.MISSING, "gender"
    )
    customers_df = customers_df.withColumn(
        "join_month", F.date_format("date_registered", "yyyy-MM")
    )
    encoder = CategoryEncoder(inputCols=list(dict.fromkeys(columns.split(","))))
    encoded_df = encoder.fit(customers_df.filter(in_split(TRAIN))).as_rows(
        customers_df, "customer_id", "split"
    )
    unseen_df = encoded_df.filter("category IS NOT NULL AND code IS NULL")
    counts_df = unseen_df.groupBy("column_name", "category").count()
    OutputFolder(spark, output_dir).write("unseen_categories", counts_df)
    return encoded_df


def feature_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write point-in-time behaviour features for every hour in which a customer had an event.

    ``receipts_with_history`` joins each labelled receipt to the features known before it. Unlike
    the lifetime features, these cannot leak the label.
    """
    campaign = Campaign(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    n_events = campaign.n_events
    history_df = history.feature_history(
        campaign.customers, campaign.ledger, campaign.offers, n_events
    )
    published_df = out.publish("feature_history", history_df, PARQUET)
    receipts_df = history.with_features_before(campaign.labels, published_df, n_events)
    out.write("receipts_with_history", receipts_df, PARQUET)
    return published_df


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the encoded features using the train split's mean and standard deviation."""
    encoded_df = materialize(Campaign(spark, data_dir).encoded)
    return (
        Standardizer(inputCols=FEATURES)
        .fit(encoded_df.filter(in_split(TRAIN)))
        .transform(encoded_df)
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customer feature columns are constant in the train split."""
    train_df = Campaign(spark, data_dir).features().filter(in_split(TRAIN))
    return column_constancy(train_df, train_df.drop("customer_id", "split").columns)


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encoded features for both splits, dropping those constant in the train split."""
    encoded_df = materialize(Campaign(spark, data_dir).encoded)
    dropper = ConstantColumnDropper(inputCols=FEATURES).fit(
        encoded_df.filter(in_split(TRAIN))
    )
    return dropper.transform(encoded_df)


def training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expiry_tolerance: int | None = None,
) -> DataFrame:
    """Write each customer's labelled receipts, joined with offer attributes and customer features.

    ``expiry_tolerance`` applies to both labels and features.
    """
    campaign = Campaign(spark, data_dir, expiry_tolerance=expiry_tolerance)
    return stages.store_examples(campaign.examples, OutputFolder(spark, output_dir))


def customer_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each customer's engagement label and raw and log-transformed order size."""
    behaviour_df = Campaign(spark, data_dir).behaviour(
        *customers.ENGAGEMENT_RATES, "transaction_aos"
    )
    return customers.customer_targets(behaviour_df)


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the train or test split and parse their registration date."""
    return Campaign(spark, data_dir).customers.select(
        "customer_id", "date_registered", "split"
    )


def impute_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing demographics and impute them with the train split's medians."""
    customers_df = Campaign(spark, data_dir).customers
    imputed_df = (
        DemographicImputer()
        .fit(customers_df.filter(in_split(TRAIN)))
        .transform(customers_df)
    )
    return imputed_df.select(
        "customer_id", "split", "gender", "age", "income", *IMPUTATION_FLAGS
    )


def _select_bins(campaign: Campaign, *measures: str) -> DataFrame:
    columns = ["customer_id", "split"]
    for measure in measures:
        prefix, _ = customers.BINNED_MEASURES[measure]
        columns += [
            measure,
            f"{prefix}_quantile_label",
            f"{prefix}_low",
            f"{prefix}_high",
        ]
    return campaign.demographics.select(columns)


def age_income_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin customers into age and income quintiles fitted on the train split."""
    return _select_bins(Campaign(spark, data_dir), "age", "income")


def tenure_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin customers into deciles of days since registration, fitted on the train split."""
    return _select_bins(Campaign(spark, data_dir), "days_registered")


def _behaviour(campaign: Campaign, *features: str) -> DataFrame:
    return campaign.behaviour(*features).drop("split")


def _logged_behaviour(campaign: Campaign, *features: str) -> DataFrame:
    return campaign.logged_behaviour(*features).drop("split")


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend (summed over mart rows), purchase count and order size."""
    return _behaviour(
        Campaign(spark, data_dir, use_catalogue=False),
        "transaction_amount",
        "transaction_cnt",
        "transaction_aos",
    )


def spend_by_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend and order size, with and without an offer completion."""
    return _behaviour(
        Campaign(spark, data_dir, use_catalogue=False),
        "transaction_oc_amount",
        "transaction_aos_oc",
        "transaction_no_oc_amount",
        "transaction_aos_no_oc",
    )


def transaction_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's purchases by whether they completed zero, one or multiple offers."""
    return _behaviour(
        Campaign(spark, data_dir),
        "num_transactions_no_oc",
        "num_transactions_oc_direct",
        "num_transactions_oc_indirect",
        "percent_oc_direct_transactions",
    )


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hours between each customer's consecutive mart rows."""
    return _behaviour(
        Campaign(spark, data_dir, use_catalogue=False), "avg_hrs_bw_transactions"
    )


def receipt_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hours between each customer's offer receipts."""
    campaign = Campaign(spark, data_dir, use_catalogue=False)
    return _logged_behaviour(campaign, "avg_offer_received_freq")


def offer_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's logged receipts, views and completions by offer type."""
    return _logged_behaviour(
        Campaign(spark, data_dir),
        "num_offer_received",
        "num_bogo_offer_received",
        "num_info_offer_received",
        "num_discount_offer_received",
        "num_offer_viewed",
        "num_bogo_offer_viewed",
        "num_info_offer_viewed",
        "num_discount_offer_viewed",
        "num_bogo_offer_completed",
        "num_info_offer_completed",
        "num_discount_offer_completed",
    )


def completed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's mart rows with a completed offer, by view status and by channel."""
    return _behaviour(
        Campaign(spark, data_dir),
        "num_offer_completed",
        "num_offer_completed_viewed",
        "num_offer_completed_not_viewed",
        "num_oc_ch_web",
        "num_oc_ch_social",
        "num_oc_ch_mobile",
        "num_oc_ch_email",
    )


def offer_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each member's views and completions per offer received."""
    return _behaviour(
        Campaign(spark, data_dir),
        "offer_view_rate",
        "offer_completion_rate",
        "info_view_rate",
    )


def reward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total reward and average reward per offer-completing purchase."""
    return _behaviour(
        Campaign(spark, data_dir),
        "total_reward_amount",
        "avg_reward_per_oc_transaction",
    )


def completion_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median duration and mean completion time of each customer's completed offers."""
    return _behaviour(
        Campaign(spark, data_dir), "median_offer_duration", "avg_offer_completion_time"
    )
