"""Validation and parsing of the raw event log."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.keys import surrogate_key
from offerloom.functions.numeric import from_cents, to_cents
from offerloom.operators.copies import COPIES_PER_BLOCK, number_copies

# The four event types, as they appear in the log.
TRANSACTION = "transaction"
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
OFFER_EVENTS = (RECEIVED, VIEWED, COMPLETED)
OFFER_COUNTS = {"receipts": RECEIVED, "views": VIEWED, "completions": COMPLETED}

PAYLOAD_KEYS_SETTING = "spark.offerloom.payloadKeys"

AMOUNT_PATTERN = r"\A[0-9]{1,9}(\.[0-9]{1,2})?\z"
JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def extract_payload(raw_events: DataFrame) -> Column:
    """Extract an event's amount or offer id as the first value in its map, regardless of key.

    For sources that do not preserve key order, set ``spark.offerloom.payloadKeys`` to the keys
    to try instead, such as ``amount,offer_id``.
    """
    if keys := raw_events.sparkSession.conf.get(PAYLOAD_KEYS_SETTING, ""):
        return F.coalesce(
            *(F.try_element_at("value", F.lit(key)) for key in keys.split(","))
        )
    return F.expr("get(map_values(value), 0)")


def is_kind(*kinds: str) -> Column:
    """Return a predicate matching any of the given event types."""
    return F.expr(f"event IN ({', '.join(map(repr, kinds))})")


def count_kind(kind: str) -> Column:
    """Return an aggregate expression that counts events of the given type."""
    return F.count_if(is_kind(kind))


def _validation_rules(payload: Column) -> dict[str, Column]:
    """Return the predicates a valid event must satisfy, keyed by rejection reason."""
    return {
        "missing person": F.col("person").isNotNull(),
        "unknown event kind": is_kind(TRANSACTION, *OFFER_EVENTS),
        "missing or negative time": F.col("time") >= 0,
        "missing payload": payload.isNotNull(),
        "malformed amount": ~is_kind(TRANSACTION) | payload.rlike(AMOUNT_PATTERN),
    }


def valid_events(raw_events: DataFrame) -> DataFrame:
    """Return the valid events, including duplicates, with the payload parsed into typed columns.

    Transactions get ``amount_cents`` and other event types get ``offer_id``. Every operator with
    an ``events`` argument expects this schema. Also supports streaming DataFrames.
    """
    if "batch_no" not in raw_events.columns:
        raw_events = raw_events.withColumn("batch_no", F.lit(None).cast("int"))
    payload = extract_payload(raw_events)
    return raw_events.filter(reduce(and_, _validation_rules(payload).values())).select(
        F.col("person").alias("customer_id"),
        "event",
        "time",
        payload.alias("payload"),
        F.when(~is_kind(TRANSACTION), payload).alias("offer_id"),
        F.when(is_kind(TRANSACTION), to_cents(payload)).alias("amount_cents"),
        "batch_no",
    )


def filter_invalid_events(raw_events: DataFrame) -> DataFrame:
    """Return the raw rows rejected by :func:`valid_events`, with the first ``reason``."""
    rules = _validation_rules(extract_payload(raw_events)).items()
    failures = [
        F.when(~predicate.eqNullSafe(True), reason) for reason, predicate in rules
    ]
    return raw_events.withColumn("reason", F.coalesce(*failures)).filter(
        F.col("reason").isNotNull()
    )


def flatten_events(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each payload into an offer id or an amount, without validating or dropping rows."""
    payload = extract_payload(records)
    is_amount = is_kind(TRANSACTION) & payload.rlike(JSON_NUMBER_PATTERN)
    return records.select(
        *keep,
        F.col("person").alias("customer_id"),
        "event",
        "time",
        F.when(is_kind(*OFFER_EVENTS), payload).alias("offer_id"),
        F.when(is_amount, payload.try_cast("double")).alias("transaction_amount"),
    )


def extract_transactions(
    events: DataFrame, copies_per_block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Return one row per purchase, each with a unique ``transaction_id``.

    The log has no primary key, so the id is a hash of the purchase, its batch number and its index
    among duplicate rows. It does not depend on row order, partitioning or later batches.
    """
    key_cols = ["customer_id", "time", "amount_cents", "batch_no"]
    counts = (
        events.filter(is_kind(TRANSACTION))
        .groupBy(key_cols)
        .agg(F.count("*").alias("copies"))
    )
    return number_copies(counts, copies_per_block).select(
        surrogate_key(*key_cols, "copy").alias("transaction_id"),
        "customer_id",
        F.col("time").alias("transaction_time"),
        from_cents("amount_cents").alias("transaction_amount"),
    )


def extract_offer_stage(events: DataFrame, kind: str) -> DataFrame:
    """Select receipts, views or completions, with stage columns such as ``offer_viewed_time``."""
    flag_col = kind.replace(" ", "_")
    return events.filter(is_kind(kind)).select(
        "customer_id",
        "offer_id",
        F.col("time").alias(f"{flag_col}_time"),
        F.lit(1).alias(flag_col),
    )


def hourly_activity(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count events per customer, hour, offer and ``extra_keys``. Purchases have a null offer.

    Returns ``receipts``, ``views``, ``completions`` and ``purchases``, along with
    ``spend_cents``. This pre-aggregation mitigates data skew: even a high-volume account is
    reduced to a few rows per campaign hour.
    """
    return events.groupBy("customer_id", "offer_id", "time", *extra_keys).agg(
        *[count_kind(kind).alias(name) for name, kind in OFFER_COUNTS.items()],
        count_kind(TRANSACTION).alias("purchases"),
        F.sum("amount_cents").alias("spend_cents"),
    )


def offer_hours(events: DataFrame) -> DataFrame:
    """Return :func:`hourly_activity` for receipts, views and completions only."""
    return hourly_activity(events.filter(is_kind(*OFFER_EVENTS))).drop(
        "purchases", "spend_cents"
    )


def purchase_hours(events: DataFrame) -> DataFrame:
    """Aggregate transactions by customer and hour into ``purchases`` and ``spend_cents``."""
    return (
        events.filter(is_kind(TRANSACTION))
        .groupBy("customer_id", "time")
        .agg(
            F.count("*").alias("purchases"), F.sum("amount_cents").alias("spend_cents")
        )
    )


def deduplicate(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its occurrence count and first and last batch."""
    return events.groupBy("customer_id", "event", "time", "payload").agg(
        F.count("*").alias("copies"),
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
    )
