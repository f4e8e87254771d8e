"""Streaming ingestion of JSON event lines."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators.events import flatten_events
from offerloom.sources import feeds
from offerloom.sources.revised_table import VersionedTable
from offerloom.sources.schemas import LONG, STRING, schema_of
from offerloom.streaming.sinks import LiveTable

_QUARANTINE_SCHEMA = schema_of(
    line_id=LONG, file_name=STRING, line=STRING, reason=STRING
)


def get_quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of lines rejected from the event table at ``path``."""
    return VersionedTable(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)


def live_events(feed_lines: DataFrame, path: str) -> LiveTable:
    """Build a live table of typed events from the events feed, quarantining invalid lines."""
    spark = feed_lines.sparkSession
    parsed = feeds.parse_feed(feed_lines, feeds.EVENTS, nested_as_text=True)

    def extract_accepted_events(lines: DataFrame) -> DataFrame:
        return flatten_events(
            feeds.filter_by_status(lines, feeds.ACCEPTED), keep=("line_id",)
        )

    events_table = VersionedTable(spark, path, extract_accepted_events(parsed).schema)
    quarantine_table = get_quarantine_table(spark, path)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            events_table.write(extract_accepted_events(batch_df), batch_id)
            quarantine_table.write(
                feeds.filter_by_status(batch_df, feeds.QUARANTINED), batch_id
            )
        finally:
            batch_df.unpersist()

    return LiveTable(parsed, events_table, append_batch)
