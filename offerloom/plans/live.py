"""Incremental jobs that update a stored table with the available input and return it.

Rerunning a job with the same ``output_dir`` resumes where it stopped. To run a stream
continuously, build its :class:`~offerloom.streaming.sinks.LiveTable` and call ``start``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators import activity, funnel, recommend
from offerloom.operators.events import valid_events
from offerloom.plans import stages
from offerloom.plans.campaign import Campaign
from offerloom.sources import feeds
from offerloom.sources.outputs import PARQUET, OutputFolder
from offerloom.sources.storage import materialize, read_text_file, write_text_file
from offerloom.sources.tables import InputTables
from offerloom.streaming.deliveries import IncrementalMart, ProfileStore, content_digest
from offerloom.streaming.ingest import live_events
from offerloom.streaming.labels import build_live_labels
from offerloom.streaming.scoring import build_live_scores
from offerloom.streaming.sinks import build_live_aggregate


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(InputTables(spark, data_dir).stream("campaign_events"))


def stream_event_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming JSON event lines into a typed table and quarantine invalid lines."""
    lines_df = InputTables(spark, data_dir).stream("feed_lines")
    return live_events(
        lines_df, OutputFolder(spark, output_dir).path("live_events")
    ).catch_up()


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update hourly event counts and revenue."""
    totals_df = activity.hourly_totals(_event_stream(spark, data_dir))
    path = OutputFolder(spark, output_dir).path("live_hourly_counts")
    return build_live_aggregate(totals_df, path, ["time"]).catch_up()


def stream_offer_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update funnel stage counts and rates for every offer in the catalogue.

    The stream counts all offer IDs and the catalogue is joined at publish time, so offers added to
    the catalogue after their events arrive are still included.
    """
    out = OutputFolder(spark, output_dir)
    counts_stream = funnel.stage_counts(_event_stream(spark, data_dir))
    counts_df = build_live_aggregate(
        counts_stream, out.path("live_offer_counts"), ["offer_id"]
    ).catch_up()
    rates_df = funnel.stage_rates(counts_df, Campaign(spark, data_dir).offers)
    return out.report("current_funnel", rates_df)


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's lifetime event counts and spend."""
    totals_df = activity.customer_totals(_event_stream(spark, data_dir))
    path = OutputFolder(spark, output_dir).path("live_customer_totals")
    return build_live_aggregate(totals_df, path, ["customer_id"]).catch_up()


def stream_best_offer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's highest-probability positive prediction."""
    tables = InputTables(spark, data_dir)
    best_offers_df = recommend.best_offers(
        tables.stream("prediction_log"), tables.read("model_specs")
    )
    path = OutputFolder(spark, output_dir).path("live_best_offers")
    return build_live_aggregate(best_offers_df, path, ["customer_id"]).catch_up()


def stream_receipt_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update receipt labels, correcting for late-arriving receipts and purchases."""
    path = OutputFolder(spark, output_dir).path("live_receipt_labels")
    return build_live_labels(_event_stream(spark, data_dir), path).catch_up()


def _ensure_scoring_run(campaign: Campaign, out: OutputFolder, refresh: bool) -> str:
    """Ensure the saved models and features come from the same training run, and return its ID.

    A marker file, written last, links the features to the run. New events do not invalidate the
    run, but any other change to the inputs, settings or models does.
    """
    spark = out.spark
    marker_path = out.path("progress/encoded_features")
    index = stages.read_model_index(out)
    input_states = campaign.basis(
        name for name in stages.INPUTS_WITH_SPECS if name != "campaign_events"
    )
    inputs_match = all(
        index.get("basis", {}).get(name) == state
        for name, state in input_states.items()
    )
    if (
        refresh
        or not inputs_match
        or read_text_file(spark, marker_path) != index["run"]
    ):
        write_text_file(spark, marker_path, "")
        encoded_df = out.publish("encoded_features", campaign.encoded, PARQUET)
        stages.train_models_if_stale(campaign.with_features(encoded_df), out)
        write_text_file(spark, marker_path, stages.read_model_index(out)["run"])
    return read_text_file(spark, marker_path)


def stream_score_receipts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Score incoming receipts with the saved offer models and stored customer features.

    Models and features are saved once and reloaded on every restart to keep scores consistent.
    ``refresh`` updates both from the events received so far. Whenever they change, all receipts
    are rescored into a new table.
    """
    campaign = Campaign(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    path = out.path(
        f"live_receipt_scores/{_ensure_scoring_run(campaign, out, refresh)}"
    )
    encoded_df = spark.read.parquet(out.path("encoded_features"))
    models = stages.load_models(out)
    events_df = _event_stream(spark, data_dir)
    return build_live_scores(
        events_df, encoded_df, campaign.offers, models, path
    ).catch_up()


def incremental_engagement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new and changed batches into the stored engagement mart in batch order.

    One pass over the event log detects these batches, and a second materializes them partitioned
    by ``batch_no``. A batch that has gained rows is merged again; one that has lost rows raises an
    error. Batches removed from the log entirely are retained in the mart.
    """
    campaign = Campaign(spark, data_dir)
    mart = IncrementalMart(
        spark, OutputFolder(spark, output_dir).path("live_engagement_mart")
    )
    digests = dict(campaign.events.groupBy("batch_no").agg(content_digest()).collect())
    if None in digests:
        raise ValueError(
            "Every event needs a batch_no for the mart to be built by delivery."
        )
    pending_batches = sorted(
        batch_no for batch_no, _ in digests.items() - mart.digests().items()
    )
    pending_df = campaign.events.filter(F.col("batch_no").isin(pending_batches))
    pending_df = materialize(pending_df, ["batch_no"], even=False)
    for batch_no in pending_batches:
        mart.apply(
            batch_no, pending_df.filter(F.col("batch_no") == batch_no), campaign.offers
        )
    return mart.read()


def merge_profile_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert profile feed records into a stored copy of the profiles table.

    Returns all profiles with the action taken. Invalid lines go to ``quarantined_profile_lines``.
    """
    tables = InputTables(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    parsed_df = materialize(feeds.parse_feed(tables.read("feed_lines"), feeds.PROFILES))
    quarantined_df = feeds.filter_by_status(parsed_df, feeds.QUARANTINED)
    out.write(
        "quarantined_profile_lines",
        quarantined_df.select("line_id", "file_name", "line", "reason"),
        PARQUET,
    )
    store = ProfileStore(spark, out.path("live_profiles"))
    store.seed(tables.read("profiles"))
    return store.merge(feeds.filter_by_status(parsed_df, feeds.ACCEPTED))
