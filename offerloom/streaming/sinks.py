"""Streaming table sinks with exactly-once writes across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offerloom.sources.revised_table import VersionedTable
from offerloom.sources.storage import scratch_scope


@dataclass(frozen=True)
class LiveTable:
    """A stream, its target table, and the function that applies each micro-batch.

    The micro-batch id is used as the table revision, which makes replays idempotent.
    The checkpoint is stored in the table's directory, so that the two stay together.
    No watermark is set, because events must be processed however late they arrive.
    """

    stream: DataFrame
    table: VersionedTable
    apply_batch: Callable[[DataFrame, int], None]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/progress")
            .foreachBatch(self._apply_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply_batch(batch_df, batch_id)


def build_live_aggregate(
    aggregate: DataFrame, path: str, key_columns: Sequence[str]
) -> LiveTable:
    """Build a live table that tracks a streaming aggregation by upserting the changed groups."""
    table = VersionedTable(aggregate.sparkSession, path, aggregate.schema, key_columns)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.write(batch_df, batch_id):
            # The batch is already committed, but must still run to advance the aggregation state.
            batch_df.write.format("noop").mode("append").save()

    return LiveTable(aggregate, table, upsert_batch)
