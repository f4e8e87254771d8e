"""Jobs that ingest raw feeds and the raw event log into typed tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators import events, offers
from offerloom.plans.campaign import Campaign
from offerloom.session import run_concurrently
from offerloom.sources import feeds
from offerloom.sources.outputs import PARQUET, OutputFolder
from offerloom.sources.storage import materialize
from offerloom.sources.tables import InputTables


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _land_and_read(lines_df: DataFrame, out: OutputFolder) -> DataFrame:
    feeds.land_lines(lines_df, out.path("landing"))
    return feeds.read_landed(out.spark, out.path("landing"))


def ingest_json_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON Lines feeds into typed tables and count valid and invalid lines per file.

    Invalid lines are written to ``quarantined_lines`` with the rejection reason. The typed tables
    use the input table names, so the ``tables`` directory can be the ``data_dir`` of other jobs.
    """
    out = OutputFolder(spark, output_dir)
    lines_df = _land_and_read(InputTables(spark, data_dir).read("feed_lines"), out)
    feed_dfs = run_concurrently(
        spark, lambda feed: feeds.parse_feed(lines_df, feed), feeds.FEEDS
    )
    quarantined_line = F.when(F.col("status") == feeds.QUARANTINED, F.col("line"))
    parsed_df = materialize(
        _union_by_name([*feed_dfs, feeds.find_unknown_feed_lines(lines_df)]).withColumn(
            "line", quarantined_line
        )
    )
    accepted_df = feeds.filter_by_status(parsed_df, feeds.ACCEPTED)
    quarantined_df = feeds.filter_by_status(parsed_df, feeds.QUARANTINED)
    tables = {
        "quarantined_lines": quarantined_df.select(
            "feed", "file_name", "line", "reason"
        )
    }
    for feed in feeds.FEEDS:
        tables[f"tables/{feed.table}.parquet"] = feed.lines_of(accepted_df).select(
            feed.schema.names
        )
    run_concurrently(spark, lambda name: out.write(name, tables[name], PARQUET), tables)
    return feeds.count_lines_by_file(parsed_df)


def read_event_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read well-formed event lines and flatten each payload into an amount or an offer ID."""
    lines_df = feeds.EVENTS.lines_of(InputTables(spark, data_dir).read("feed_lines"))
    landed_df = _land_and_read(lines_df, OutputFolder(spark, output_dir))
    parsed_df = feeds.parse_feed(landed_df, feeds.EVENTS, nested_as_text=True)
    return events.flatten_events(feeds.filter_by_status(parsed_df, feeds.ACCEPTED))


def base_event_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the event log into one table per event type and return the union of all four.

    Purchases go to ``transactions``. The other types are written in one pass to ``offer_events``,
    partitioned by event type. Invalid events go to ``quarantined_events`` with a rejection reason.
    """
    campaign = Campaign(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    offer_events_df = campaign.events.filter(
        events.is_kind(*events.OFFER_EVENTS)
    ).select("customer_id", "event", "time", "offer_id")
    tables = [
        ("offer_events", offer_events_df, ["event"]),
        ("transactions", events.extract_transactions(campaign.events), []),
        (
            "quarantined_events",
            events.filter_invalid_events(campaign.tables.read("campaign_events")),
            [],
        ),
    ]

    def publish_table(table: tuple[str, DataFrame, list[str]]) -> DataFrame:
        name, df, partition_by = table
        return out.publish(name, df, PARQUET, partition_by)

    published_offer_events_df, transactions_df, _ = run_concurrently(
        spark, publish_table, tables
    )
    transaction_events_df = transactions_df.select(
        "customer_id",
        F.lit(events.TRANSACTION).alias("event"),
        F.col("transaction_time").alias("time"),
        "transaction_amount",
        "transaction_id",
    )
    return _union_by_name([published_offer_events_df, transaction_events_df])


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid transactions, each with a unique ID."""
    return events.extract_transactions(Campaign(spark, data_dir).events)


def offers_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid offer-received events."""
    return events.extract_offer_stage(Campaign(spark, data_dir).events, events.RECEIVED)


def offers_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid offer-viewed events."""
    return events.extract_offer_stage(Campaign(spark, data_dir).events, events.VIEWED)


def offers_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid offer-completed events."""
    return events.extract_offer_stage(
        Campaign(spark, data_dir).events, events.COMPLETED
    )


def invalid_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that fail validation, by batch and rejection reason."""
    invalid_df = events.filter_invalid_events(
        InputTables(spark, data_dir).read("campaign_events")
    )
    return invalid_df.groupBy("batch_no", "reason").agg(F.count("*").alias("n_events"))


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events, recording each event's occurrence count and source batches."""
    return events.deduplicate(Campaign(spark, data_dir).events)


def expand_offers(
    spark: SparkSession, data_dir: str, every_type: bool = False
) -> DataFrame:
    """Return the offer catalogue with durations in hours, offer keys, and channel and type flags.

    The three standard offer types always get a flag column. ``every_type`` adds one for every
    other type in the catalogue.
    """
    catalogue_df = InputTables(spark, data_dir).read("offers")
    flag_types = list(offers.OFFER_TYPES)
    if every_type:
        catalogue_types = {
            row.offer_type
            for row in catalogue_df.select("offer_type").distinct().collect()
        }
        flag_types += sorted(catalogue_types - {*flag_types, None})
    return offers.expand_offers(catalogue_df, flag_types).drop("channels")
