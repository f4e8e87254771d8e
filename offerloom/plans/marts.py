"""Jobs that build the engagement and funnel marts and related attribution and funnel reports."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import (
    attribution,
    engagement,
    funnel,
    payoff,
    reconciliation,
    retention,
)
from offerloom.plans import stages
from offerloom.plans.campaign import Campaign
from offerloom.sources.outputs import OutputFolder
from offerloom.sources.storage import materialize


def transaction_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expiry_tolerance: int | None = None,
) -> DataFrame:
    """Build the engagement mart: each purchase with its attributed offers, receipts and views.

    If ``expiry_tolerance`` is set, completions are attributed to a receipt only up to that many
    hours after it expires.
    """
    campaign = Campaign(spark, data_dir, expiry_tolerance=expiry_tolerance)
    return stages.export_engagement_mart(campaign, OutputFolder(spark, output_dir))


def engagement_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement to one row per purchase to avoid double counting."""
    campaign = Campaign(spark, data_dir)
    return engagement.engagement_per_purchase(
        campaign.events, campaign.completions, campaign.offers
    )


def attribute_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each distinct completion, with or without a purchase, to its receipt and views."""
    return Campaign(spark, data_dir).completions.selectExpr(
        "customer_id",
        "offer_id",
        "time AS offer_completed_time",
        "offer_received_time",
        "size(view_times) AS n_view_hours",
        f"coalesce(array_min(view_times), {attribution.NO_TIME}) AS first_viewed_time",
    )


def label_receipts(
    spark: SparkSession, data_dir: str, expiry_tolerance: int | None = None
) -> DataFrame:
    """Label each receipt by whether a purchase completed the offer.

    If ``expiry_tolerance`` is set, completions more than that many hours after expiry are ignored.
    """
    return Campaign(spark, data_dir, expiry_tolerance=expiry_tolerance).labels


def expiry_sensitivity(
    spark: SparkSession, data_dir: str, tolerances: str = "0,6,24,72,168"
) -> DataFrame:
    """Count the completed receipts per offer that each expiry tolerance would retain.

    ``tolerances`` is a comma-separated list of hours. Use the report to choose one before training.
    """
    campaign = Campaign(spark, data_dir)
    hours = [int(value) for value in tolerances.split(",")]
    return attribution.expiry_sensitivity(campaign.labels, campaign.offers, hours)


def attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleanly attributed completions per offer and break down the rest by reason."""
    campaign = Campaign(spark, data_dir)
    return attribution.audit_attribution(
        campaign.activity_without_views, campaign.offers
    )


def receipt_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's first view and completion, and the spend while it was active."""
    return Campaign(spark, data_dir).journeys


def offer_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offer's ROI from its reward cost and incremental spend while it was active."""
    campaign = Campaign(spark, data_dir)
    return payoff.offer_roi(
        campaign.journeys,
        campaign.purchase_hours,
        campaign.offers,
        campaign.last_hour or 0,
    )


def reconcile_rewards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile spend against offer terms and write corrections for owed or unearned rewards."""
    campaign = Campaign(spark, data_dir)
    hourly_dfs = campaign.offer_hours, campaign.purchase_hours
    reconciled_df = materialize(
        reconciliation.reconcile_rewards(*hourly_dfs, campaign.offers)
    )
    OutputFolder(spark, output_dir).write(
        "reward_corrections", reconciled_df.filter("reward_owed != 0")
    )
    return reconciled_df


def purchase_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier repurchase curves for purchases with and without a completed offer."""
    campaign = Campaign(spark, data_dir)
    intervals_df = retention.interpurchase_times(
        campaign.events, campaign.last_hour or 0
    )
    return retention.kaplan_meier(intervals_df, ["segment"])


def offer_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the funnel mart: each offer's view and completion rates, and spend per completer."""
    return stages.build_funnel_mart(
        Campaign(spark, data_dir), OutputFolder(spark, output_dir)
    )


def offer_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel stage counts and sums per offer, including withdrawn offers."""
    return funnel.stage_totals(Campaign(spark, data_dir).events)


def rank_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank redeemable offers by engagement relative to difficulty."""
    campaign = Campaign(spark, data_dir)
    return funnel.rank_offers(funnel.funnel_mart(campaign.events, campaign.offers))


def top_offers(
    spark: SparkSession, data_dir: str, ranks: int = funnel.TOP_RANKS
) -> DataFrame:
    """Return the top-ranked offers, the fallback for customers with no model recommendation."""
    campaign = Campaign(spark, data_dir)
    ranked_df = funnel.rank_offers(
        funnel.funnel_mart(campaign.events, campaign.offers), ranks
    )
    return (
        ranked_df.filter("is_top")
        .drop("is_top")
        .orderBy("rank_contribution_score", "offer_id")
    )


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare view and completion rates across delivery channels."""
    campaign = Campaign(spark, data_dir)
    return funnel.channel_funnel(campaign.events, campaign.offers)
