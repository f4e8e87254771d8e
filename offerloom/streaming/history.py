"""Persistent event history for incremental jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.events import hourly_activity
from offerloom.operators.joins import broadcast_if_small
from offerloom.sources.revised_table import VersionedTable
from offerloom.sources.schemas import INT, LONG, STRING, schema_of

CUSTOMER_OFFER_KEY = ["customer_id", "offer_id"]
NUM_CUSTOMER_BUCKETS = 4096

_HOURS_PER_CLUSTER = 168
_COUNT_COLUMNS = ("receipts", "views", "completions", "purchases")
_ACTIVITY_SCHEMA = schema_of(
    customer_id=STRING,
    offer_id=STRING,
    time=LONG,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    bucket=INT,
)


def _customer_bucket() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(NUM_CUSTOMER_BUCKETS)).cast("int")


def customer_offer_hash() -> Column:
    """Hash the customer-offer key for use in filters, where a collision only keeps extra rows."""
    return F.xxhash64(*CUSTOMER_OFFER_KEY).alias("pair")


class ActivityHistory:
    """Event counts per customer, offer and hour, appended per batch and compacted.

    A late event can depend on any past receipt, so the history never expires and is stored in a
    table rather than in streaming state. Rows are clustered by kind, week, customer bucket and
    hour, and lookups push down the predicates they have on those. A batch therefore reads only
    its own customers' pages and, for the much larger purchase history, only the relevant weeks.
    """

    def __init__(self, spark: SparkSession, path: str):
        week = F.expr(f"time DIV {_HOURS_PER_CLUSTER}")
        cluster_columns = [F.col("purchases") > 0, week, "bucket", "time"]
        self._table = VersionedTable(
            spark, path, _ACTIVITY_SCHEMA, cluster_by=cluster_columns
        )

    def add(self, events: DataFrame, batch_no: int) -> DataFrame:
        """Append and return the hourly counts for a batch of valid events."""
        self._table.write(
            hourly_activity(events).withColumn("bucket", _customer_bucket()), batch_no
        )
        return self._table.read_revision(batch_no)

    def offer_rows(self, keys: DataFrame) -> DataFrame:
        """Return per-batch offer event counts for the buckets of the customers in ``keys``."""
        bucket_filter, _ = self._bounds(keys)
        return self._table.read().filter((F.col("purchases") == 0) & bucket_filter)

    def offer_hours(self, keys: DataFrame) -> DataFrame:
        """Sum hourly offer events across batches for the customers in the materialized ``keys``."""
        return aggregate_hourly_totals(
            self.offer_rows(keys), keys.select("customer_id")
        )

    def purchase_hours(self, keys: DataFrame) -> DataFrame:
        """Sum purchase counts across batches for the customer hours in the materialized ``keys``."""
        bucket_filter, time_filter = self._bounds(keys)
        purchases = self._table.read().filter(
            (F.col("purchases") > 0) & bucket_filter & time_filter
        )
        return aggregate_hourly_totals(purchases, keys.select("customer_id", "time"))

    @staticmethod
    def _bounds(keys: DataFrame) -> tuple[Column, Column]:
        """Build filters for the customer buckets and time range covered by ``keys``.

        Rows written by an earlier version have a null bucket and always pass the bucket filter.
        """
        bounds = keys.agg(
            F.collect_set(_customer_bucket()), F.min("time"), F.max("time")
        )
        buckets, min_time, max_time = bounds.first()
        in_list = ", ".join(map(str, sorted(buckets))) or "NULL"
        return F.expr(f"bucket IN ({in_list}) OR bucket IS NULL"), F.col(
            "time"
        ).between(min_time, max_time)


def aggregate_hourly_totals(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Sum hourly counts across batches for the ``history`` rows that match ``keys``."""
    return (
        history.join(broadcast_if_small(keys), keys.columns, "left_semi")
        .groupBy(*CUSTOMER_OFFER_KEY, "time")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )
