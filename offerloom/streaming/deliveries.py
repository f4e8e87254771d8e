"""Tables updated incrementally, one batch delivery at a time."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.attribution import attribute_completions
from offerloom.operators.customers import UNCHANGED, merge_profiles
from offerloom.operators.engagement import engagement_mart
from offerloom.operators.events import (
    OFFER_EVENTS,
    TRANSACTION,
    is_kind,
    extract_transactions,
)
from offerloom.operators.joins import broadcast_if_small
from offerloom.sources.revised_table import VersionedTable
from offerloom.sources.schemas import ENGAGEMENT_MART_SCHEMA, PROFILES_SCHEMA
from offerloom.sources.storage import (
    list_dir,
    materialize,
    scratch_scope,
    write_text_file,
)
from offerloom.streaming.history import (
    ActivityHistory,
    aggregate_hourly_totals,
    customer_offer_hash,
)

_MART_SORT_COLUMNS = ["transaction_time", "transaction_id"]


def _event_hash() -> Column:
    return F.xxhash64("customer_id", "event", "time", "payload").alias("event_hash")


def _customer_hour_hash(time: str = "time") -> Column:
    return F.xxhash64("customer_id", time).alias("hour")


def content_digest() -> Column:
    """Aggregate valid events into an order-independent digest of their count and hash sum."""
    hash_sum = F.coalesce(F.sum(_event_hash().cast("decimal(28, 0)")), F.lit(0))
    return F.concat_ws("x", F.count("*"), hash_sum).alias("digest")


class _MergeAttempt(NamedTuple):
    """The target revision and content digest of a batch, recorded when its merge starts."""

    revision: int
    batch_no: int
    digest: str


class IncrementalMart:
    """An incrementally updated engagement mart that matches a full rebuild of the applied batches.

    Each batch inserts rows for its own transactions and recomputes earlier transactions whose
    attribution its offer events may change. All other rows are untouched and retain the offer
    attributes that the catalogue had when they were written.

    Batches are tracked by content digest. Merging is idempotent, because transaction ids are
    stable and duplicate offer events are ignored. A batch that has gained rows is therefore
    merged again, while one with deleted or modified rows is rejected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._mart = VersionedTable(
            spark,
            path,
            ENGAGEMENT_MART_SCHEMA,
            ["transaction_id"],
            cluster_by=_MART_SORT_COLUMNS,
        )
        self._history = ActivityHistory(spark, f"{path}/history")

    def digests(self) -> dict[int, str]:
        """Return the :func:`content_digest` of each committed batch as of its latest merge."""
        committed = set(self._mart.revisions())
        return {
            a.batch_no: a.digest for a in self._attempts() if a.revision in committed
        }

    def applied(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(self.digests())

    def read(self) -> DataFrame:
        """Read the mart as of the last committed batch."""
        return self._mart.read_seldom_replaced()

    def apply(self, batch_no: int, events: DataFrame, offers: DataFrame) -> None:
        """Merge a materialized table of all valid events in one batch, unless already applied."""
        digest = events.agg(content_digest()).first()[0]
        if self.digests().get(batch_no) != digest:
            with scratch_scope():
                revision = self._begin(batch_no, digest, events)
                self._mart.write(
                    self._changed_rows(revision, batch_no, events, offers), revision
                )

    def _attempts(self) -> list[_MergeAttempt]:
        name_parts = (
            name.split("_") for name in list_dir(self._spark, f"{self._path}/attempts")
        )
        return sorted(
            _MergeAttempt(*map(int, numbers), digest) for *numbers, digest in name_parts
        )

    def _begin(self, batch_no: int, digest: str, events: DataFrame) -> int:
        """Check that changes to the batch are append-only, and record it under a new revision."""
        counts_dir = f"{self._path}/contents"
        hash_counts = events.groupBy(_event_hash()).count()
        if prior_revisions := [
            a.revision for a in self._attempts() if a.batch_no == batch_no
        ]:
            prior_counts = self._spark.read.parquet(
                f"{counts_dir}/{prior_revisions[-1]}"
            )
            joined = prior_counts.toDF("event_hash", "before").join(
                hash_counts, "event_hash", "left"
            )
            if n_missing := joined.filter("before > coalesce(count, 0)").count():
                raise ValueError(
                    f"Delivery {batch_no} has lost or changed {n_missing} events since it was merged. "
                    "Restore them, or build the mart anew in another folder."
                )
        revision = (
            max(
                [
                    0,
                    *self._mart.revisions(),
                    *map(int, list_dir(self._spark, counts_dir)),
                ]
            )
            + 1
        )
        hash_counts.write.parquet(f"{counts_dir}/{revision}")
        write_text_file(
            self._spark, f"{self._path}/attempts/{revision}_{batch_no}_{digest}", ""
        )
        return revision

    def _changed_rows(
        self, revision: int, batch_no: int, events: DataFrame, offers: DataFrame
    ) -> DataFrame:
        """Build mart rows for the batch's transactions and the existing ones it may affect.

        Only offers completed in the same customer hours are attributed. Lookups use hashed keys,
        so a collision only causes a transaction to be recomputed unnecessarily.
        """
        new_activity = self._history.add(
            events.filter(is_kind(*OFFER_EVENTS)), revision
        )
        purchases = extract_transactions(events.withColumn("batch_no", F.lit(batch_no)))
        history = self._history.offer_rows(events).select(
            "*", customer_offer_hash(), _customer_hour_hash()
        )
        completions = materialize(
            history.filter("completions > 0").select("pair", "hour", "time")
        )
        hours = events.filter(is_kind(TRANSACTION)).select(_customer_hour_hash())
        if committed := set(self._mart.revisions()):
            earliest = new_activity.groupBy(customer_offer_hash()).agg(
                F.min("time").alias("earliest")
            )
            affected_completions = completions.join(earliest, "pair").filter(
                "time >= earliest"
            )
            stale_hours = materialize(affected_completions.select("hour", "time"))
            stale_purchases = self._stored_purchases(stale_hours, purchases.columns)
            if committed - {
                a.revision for a in self._attempts() if a.batch_no != batch_no
            }:
                stale_purchases = stale_purchases.join(
                    purchases, "transaction_id", "left_anti"
                )
            purchases = purchases.unionByName(stale_purchases)
            hours = hours.union(stale_hours.select("hour"))
        affected_keys = materialize(
            completions.join(hours, "hour", "left_semi").select("pair")
        )
        hourly_totals = aggregate_hourly_totals(history, affected_keys)
        return engagement_mart(purchases, attribute_completions(hourly_totals), offers)

    def _stored_purchases(
        self, customer_hours: DataFrame, columns: list[str]
    ) -> DataFrame:
        """Read the existing transactions for the given customer hours.

        The mart is clustered by hour, so the scan skips data outside their time range.
        """
        min_time, max_time = customer_hours.agg(F.min("time"), F.max("time")).first()
        return (
            self._mart.read_unmerged()
            .filter(F.col("transaction_time").between(min_time, max_time))
            .select(*columns, _customer_hour_hash("transaction_time"))
            .join(
                broadcast_if_small(customer_hours.select("hour")), "hour", "left_semi"
            )
            .drop("hour")
            .distinct()
        )


class ProfileStore:
    """A persistent profile table that supports upserts. Profiles are never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, PROFILES_SCHEMA, ["id"])

    def seed(self, profiles: DataFrame) -> None:
        """Write the initial snapshot, unless the store already has one."""
        self._table.write(profiles, 0)

    def read(self) -> DataFrame:
        """Return the current profile of every member."""
        return self._table.read()

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert full records, keeping the one with the highest ``line_id`` for each id.

        Returns every member's record after the merge, with the ``action`` taken on it.
        """
        merged = merge_profiles(self.read(), updates)
        next_revision = max(self._table.revisions(), default=-1) + 1
        self._table.write(merged.filter(F.col("action") != UNCHANGED), next_revision)
        return merged
