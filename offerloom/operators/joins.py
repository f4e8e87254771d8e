"""Size-based join strategy selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.sources.storage import materialize

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_SUMMARY_ROWS = 4096


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if its estimated size is at most ``max_bytes``.

    A larger table, or one of unknown size, is returned unchanged. Spark then shuffles both sides,
    and adaptive query execution splits skewed partitions.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if int(str(size_bytes)) <= max_bytes else df


def broadcast_if_few_rows(
    summary: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> DataFrame:
    """Materialize a grouped aggregate and add a broadcast hint if it has few rows.

    The optimizer cannot estimate an aggregate's size, and would shuffle the large side of the
    join before that size is known. Above ``max_rows`` rows, no hint is added. The result is
    materialized either way, so retried tasks join the same rows even for approximate aggregates.
    """
    arrow_table = summary.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialize(summary)
    return F.broadcast(
        summary.sparkSession.createDataFrame(arrow_table, summary.schema)
    )
