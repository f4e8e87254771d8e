"""Campaign-level aggregates and comparisons, computed directly from the valid events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.numeric import from_cents, ratio
from offerloom.operators.attribution import CUSTOMER_HOUR_KEY
from offerloom.operators.customers import MISSING
from offerloom.operators.events import (
    COMPLETED,
    OFFER_EVENTS,
    RECEIVED,
    TRANSACTION,
    VIEWED,
    count_kind,
    is_kind,
)
from offerloom.operators.offers import OFFER_KEY, join_offers

HOURS_PER_WEEK = 168
ALL_WEEKS = -1
# An HLL sketch with 2**14 registers has a standard error of about 0.8%.
REACH_SKETCH_LG_K = 14

# Maps each event type to its name in the hourly time series.
SERIES_NAMES = {
    RECEIVED: "offers_received",
    VIEWED: "offers_viewed",
    COMPLETED: "offers_completed",
    TRANSACTION: "transactions_completed",
}


def _spend() -> Column:
    return from_cents(F.expr("coalesce(sum(amount_cents), 0)"))


def event_time_series(events: DataFrame) -> DataFrame:
    """Count events by hour and event type, omitting combinations with no events."""
    return (
        events.groupBy("time", F.col("event").alias("event_name"))
        .agg(F.count("*").alias("event_count"))
        .replace(SERIES_NAMES, subset="event_name")
    )


def hourly_totals(events: DataFrame) -> DataFrame:
    """Return one row per hour with event counts by type and total revenue."""
    return events.groupBy("time").agg(
        count_kind(RECEIVED).alias("n_received"),
        count_kind(VIEWED).alias("n_viewed"),
        count_kind(COMPLETED).alias("n_completed"),
        count_kind(TRANSACTION).alias("n_transactions"),
        _spend().alias("transaction_amount"),
    )


def customer_totals(events: DataFrame) -> DataFrame:
    """Return each customer's event counts by type, spend, and first and last purchase hour."""
    purchase_time = F.when(is_kind(TRANSACTION), F.col("time"))
    return events.groupBy("customer_id").agg(
        count_kind(RECEIVED).alias("num_offer_received"),
        count_kind(VIEWED).alias("num_offer_viewed"),
        count_kind(COMPLETED).alias("num_completion_events"),
        count_kind(TRANSACTION).alias("transaction_cnt"),
        _spend().alias("total_spend"),
        F.min(purchase_time).alias("first_transaction_time"),
        F.max(purchase_time).alias("last_transaction_time"),
    )


def receipt_count_distribution(events: DataFrame) -> DataFrame:
    """Count customers by the number of offers they received."""
    return (
        events.filter(is_kind(RECEIVED))
        .groupBy("customer_id")
        .agg(F.count("*").alias("num_offers_received"))
        .groupBy("num_offers_received")
        .agg(F.count("*").alias("customer_count"))
    )


def offer_frequencies(
    events: DataFrame, customers: DataFrame, offers: DataFrame
) -> DataFrame:
    """Count receipts by split, offer key and hour, and flag each split's most frequent key."""
    receipts = (
        join_offers(events.filter(is_kind(RECEIVED)), offers, [OFFER_KEY])
        .groupBy("customer_id", OFFER_KEY, F.col("time").alias("offer_received_time"))
        .agg(F.count("*").alias("copies"))
    )
    max_key_total = F.max("key_total").over(Window.partitionBy("split"))
    return (
        receipts.join(customers.select("customer_id", "split"), "customer_id")
        .groupBy("split", OFFER_KEY, "offer_received_time")
        .agg(F.sum("copies").alias("n_receipts"))
        .withColumn(
            "key_total",
            F.sum("n_receipts").over(Window.partitionBy("split", OFFER_KEY)),
        )
        .withColumn("is_largest", F.col("key_total") == max_key_total)
    )


def campaign_kpis(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row of KPIs: members who buy, and buyers and purchases that complete an offer."""
    per_customer = (
        events.filter(~is_kind(VIEWED))
        .groupBy(CUSTOMER_HOUR_KEY)
        .agg(
            count_kind(RECEIVED).alias("receipts"),
            count_kind(TRANSACTION).alias("purchases"),
            count_kind(COMPLETED).alias("completions"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.sum("purchases").alias("purchases"),
            F.expr("sum(if(completions > 0, purchases, 0)) AS completing"),
        )
    )
    return (
        customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .selectExpr(
            "count(*) AS n_customers",
            "count_if(receipts > 0) AS n_recipients",
            "count_if(purchases > 0) AS n_buyers",
            "count_if(completing > 0) AS n_completers",
            "coalesce(sum(purchases), 0) AS n_transactions",
            "coalesce(sum(completing), 0) AS n_completing",
        )
        .withColumns(
            {
                "buyer_share": ratio("n_buyers", "n_customers"),
                "completer_share": ratio("n_completers", "n_buyers"),
                "completing_share": ratio("n_completing", "n_transactions"),
            }
        )
    )


def spend_t_test(events: DataFrame) -> DataFrame:
    """Return one row with Welch's t-test of offer-completing (``oc``) versus other purchases.

    Purchases are pre-aggregated to a count, sum and sum of squares per customer and hour. These
    use whole cents, which avoids catastrophic cancellation in the variances.
    """
    hourly_stats = (
        events.filter(is_kind(TRANSACTION, COMPLETED))
        .withColumn("cents", F.col("amount_cents").cast("decimal(12, 0)"))
        .groupBy(CUSTOMER_HOUR_KEY)
        .agg(
            (count_kind(COMPLETED) > 0).alias("completing"),
            F.count("cents").alias("n"),
            F.sum("cents").alias("cents"),
            F.expr("sum(cents * cents) AS squares"),
        )
    )

    def build_sample_stats(in_sample: Column) -> dict[str, Column]:
        n, cents, squares = (
            F.sum(F.when(in_sample, F.col(c))) for c in ("n", "cents", "squares")
        )
        variance_numerator = (squares * n - cents * cents).cast("double") / 100**2
        return {
            "n": F.coalesce(n, F.lit(0)),
            "mean": F.try_divide(from_cents(cents), n),
            "var": F.try_divide(variance_numerator, n * (n - 1.0)),
        }

    samples = {
        "oc": build_sample_stats(F.col("completing")),
        "no_oc": build_sample_stats(~F.col("completing")),
    }
    group_stats = hourly_stats.agg(
        *[
            samples[group][statistic].alias(f"{statistic}_{group}")
            for statistic in ("n", "mean", "var")
            for group in samples
        ]
    )
    se_sq_oc = F.try_divide("var_oc", "n_oc")
    se_sq_no_oc = F.try_divide("var_no_oc", "n_no_oc")
    dof_denominator = F.try_divide(se_sq_oc**2, F.col("n_oc") - 1) + F.try_divide(
        se_sq_no_oc**2, F.col("n_no_oc") - 1
    )
    return group_stats.withColumns(
        {
            "t": F.try_divide(
                F.expr("mean_oc - mean_no_oc"), F.sqrt(se_sq_oc + se_sq_no_oc)
            ),
            "dof": F.try_divide((se_sq_oc + se_sq_no_oc) ** 2, dof_denominator),
        }
    )


def segment_response(features: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute customer count, view rate, completion rate and order size per dimension value."""
    segments = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.coalesce(name, F.lit(MISSING)).alias("segment"),
        )
        for name in dimensions
    ]
    redeemable_count = F.expr("sum(num_offer_received - num_info_offer_received)")
    return (
        features.select("*", F.inline(F.array(*segments)))
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n_customers"),
            ratio(F.sum("num_offer_viewed"), F.sum("num_offer_received")).alias(
                "view_rate"
            ),
            ratio(F.sum("num_offer_completed"), redeemable_count).alias(
                "completion_rate"
            ),
            ratio(F.sum("transaction_amount"), F.sum("transaction_cnt")).alias(
                "avg_order_size"
            ),
        )
    )


def approx_offer_reach(events: DataFrame) -> DataFrame:
    """Count events and approximate distinct customers by offer, event type and week.

    Week -1 covers the whole log. It merges the weekly HLL sketches, so the log is scanned once.
    """
    return (
        events.filter(is_kind(*OFFER_EVENTS))
        .groupBy("offer_id", "event", F.expr(f"time div {HOURS_PER_WEEK} AS week"))
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), REACH_SKETCH_LG_K).alias(
                "people"
            ),
        )
        .withColumn("week", F.explode(F.array("week", F.lit(ALL_WEEKS))))
        .groupBy("offer_id", "event", "week")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("n_customers"),
        )
    )
