"""Batch scoring jobs that apply the saved offer models to all customers for the next send."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.ml.offer_models import OfferModels
from offerloom.ml.preprocessing import restore_demographics
from offerloom.operators import customers, events, recommend
from offerloom.operators.metrics import SCORE
from offerloom.operators.offers import OFFER_KEY
from offerloom.plans import stages
from offerloom.plans.campaign import Campaign
from offerloom.sources import feeds
from offerloom.sources.outputs import PARQUET, OutputFolder
from offerloom.sources.storage import materialize

_REPORTED_FEATURES = (
    "age",
    "days_registered",
    "income",
    "transaction_amount",
    "transaction_cnt",
    "offer_completion_rate",
    "income_quantile_label_enc",
)


def _send_time(campaign: Campaign) -> Column:
    return (F.lit(campaign.last_hour).cast("bigint") + 1).alias("send_time")


def _score_members(
    offer_models: OfferModels, encoded: DataFrame, send_time: Column, out: OutputFolder
) -> DataFrame:
    """Score all customer-offer pairs and write each customer's best offer to the send list."""
    receipts_df = encoded.withColumn("offer_received_time", send_time)
    scores_df = offer_models.score_with_all(receipts_df, ["customer_id"])
    flagged_df = recommend.mark_best(scores_df, offer_models.spec_table()).select(
        "customer_id", OFFER_KEY, send_time, SCORE, "is_best"
    )
    out.write("send_list", flagged_df.filter("is_best").drop("is_best"))
    return flagged_df


def score_all_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all customer-offer pairs as if sent in the next hour, and write the send list.

    Trains first, unless ``output_dir`` already has models for the same inputs and settings.
    """
    campaign = Campaign(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    encoded_df = materialize(campaign.encoded)
    stages.train_models_if_stale(campaign.with_features(encoded_df), out)
    return _score_members(
        stages.load_models(out), encoded_df, _send_time(campaign), out
    )


def _ingest_accepted_lines(
    lines_df: DataFrame, feed: feeds.Feed, out: OutputFolder
) -> DataFrame:
    parsed_df = materialize(feeds.parse_feed(lines_df, feed))
    quarantined_df = feeds.filter_by_status(parsed_df, feeds.QUARANTINED)
    columns = ["line_id", "file_name", "line", "reason"]
    out.write(
        f"quarantined_delivery/{feed.name}", quarantined_df.select(columns), PARQUET
    )
    return feeds.filter_by_status(parsed_df, feeds.ACCEPTED)


def score_next_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Ingest a feed delivery and select an offer for each new and existing customer.

    ``model_dir`` is the output folder of a previous training run. Its models, medians and bin
    edges are applied without refitting. If omitted, they are first fitted on the pre-delivery
    tables. The input tables are not modified, so reruns do not create duplicates.
    """
    campaign = Campaign(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    training_out = OutputFolder(spark, model_dir or out.folder)
    if not model_dir:
        stages.train_models_if_stale(campaign, training_out)
    offer_models = stages.load_models(training_out)

    lines_df, profiles_df = map(campaign.tables.read, ("feed_lines", "profiles"))
    customers_df = materialize(
        customers.merge_profiles(
            profiles_df, _ingest_accepted_lines(lines_df, feeds.PROFILES, out)
        )
    )
    new_events_df = events.valid_events(
        _ingest_accepted_lines(lines_df, feeds.EVENTS, out)
    )
    updated_campaign = campaign.replacing(
        events=campaign.events.unionByName(new_events_df),
        n_events=campaign.n_events + new_events_df.count(),
        customers=customers.split_customers(customers_df),
        demographics_model=restore_demographics(
            stages.read_model_index(training_out)["preprocessing"]
        ),
    )
    encoded_df = out.publish("refreshed_features", updated_campaign.encoded, PARQUET)
    send_time = _send_time(updated_campaign)
    best_offers_df = _score_members(offer_models, encoded_df, send_time, out).filter(
        "is_best"
    )
    return (
        customers_df.selectExpr("id AS customer_id", "action")
        .join(
            encoded_df.select("customer_id", *_REPORTED_FEATURES, send_time),
            "customer_id",
        )
        .join(
            best_offers_df.select("customer_id", OFFER_KEY, SCORE),
            "customer_id",
            "left",
        )
    )
