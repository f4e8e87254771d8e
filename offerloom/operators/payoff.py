"""Offer ROI and recommendation backtesting, computed from receipt journeys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.numeric import from_cents, to_cents
from offerloom.operators.attribution import NO_TIME
from offerloom.operators.offers import OFFER_KEY, is_redeemable, join_offers

_VIEWED = f"first_viewed_time != {NO_TIME}"
_COMPLETED = f"first_completed_time != {NO_TIME}"


def with_baseline_spend_rate(
    journeys: DataFrame, purchase_hours: DataFrame, last_hour: int
) -> DataFrame:
    """Add each offer window's ``hours`` up to ``last_hour`` and the customer's baseline spend rate.

    ``quiet_rate`` is the customer's spend per campaign hour outside all their offer windows, or
    null if there are no such hours. A running maximum of window end times over the customer's
    windows and purchase hours handles overlaps in one pass, without a range join.
    """
    offer_windows = journeys.withColumns(
        {
            "time": F.col("offer_received_time"),
            "last": F.least("window_end", F.lit(last_hour)),
        }
    )
    by_customer = Window.partitionBy("customer_id")
    by_time = by_customer.orderBy("time", F.desc_nulls_last("last"))
    max_prior_end = F.max("last").over(
        by_time.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_hours = F.expr("greatest(last - greatest(reach, time - 1), 0)")
    baseline_cents = F.expr("if(reach >= time, 0, coalesce(spend_cents, 0))")
    baseline_hours = F.lit(last_hour + 1) - F.sum(newly_covered_hours).over(by_customer)
    return (
        offer_windows.unionByName(purchase_hours, allowMissingColumns=True)
        .withColumn("reach", max_prior_end)
        .select(
            *journeys.columns,
            F.expr("greatest(last - time + 1, 0) AS hours"),
            F.try_divide(
                from_cents(F.sum(baseline_cents).over(by_customer)), baseline_hours
            ).alias("quiet_rate"),
        )
        .filter("offer_id IS NOT NULL")
    )


def offer_roi(
    journeys: DataFrame, purchase_hours: DataFrame, offers: DataFrame, last_hour: int
) -> DataFrame:
    """Compute ROI per catalogue offer from in-window spend, baseline spend and reward cost.

    Customers with no hours outside an offer window have no baseline, so their receipts are only
    counted as skipped. ``unseen_reward_cost`` covers offers that were unviewed when completed.
    """
    unseen = f"{_COMPLETED} AND NOT ({_VIEWED} AND first_viewed_time <= first_completed_time)"
    has_baseline = F.col("quiet_rate").isNotNull()

    def sum_if_has_baseline(value):
        return F.sum(F.when(has_baseline, value))

    totals = (
        with_baseline_spend_rate(journeys, purchase_hours, last_hour)
        .groupBy("offer_id")
        .agg(
            F.count_if(has_baseline).alias("n_receipts"),
            F.count_if(~has_baseline).alias("n_skipped"),
            from_cents(sum_if_has_baseline(to_cents("transaction_amount"))).alias(
                "spend"
            ),
            sum_if_has_baseline(F.expr("hours * quiet_rate")).alias("expected_spend"),
            sum_if_has_baseline(F.expr(f"int({_COMPLETED})")).alias("n_rewards"),
            sum_if_has_baseline(F.expr(f"int({unseen})")).alias("n_unseen"),
        )
    )
    return (
        offers.join(totals, "offer_id", "left")
        .fillna(0, totals.columns[1:])
        .selectExpr(
            *("offer_id", "n_receipts", "n_skipped", "spend", "expected_spend"),
            "reward * n_rewards AS reward_cost",
            "reward * n_unseen AS unseen_reward_cost",
        )
        .withColumn(
            "roi",
            F.expr("try_divide(spend - expected_spend - reward_cost, reward_cost)"),
        )
    )


def backtest(
    journeys: DataFrame, best_offers: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compute response metrics per redeemable offer key and audience.

    Only customers in ``best_offers`` are included. A receipt's audience is "recommended" if its key
    is the customer's ``model_offer``, "fallback" if that is null, and "other" otherwise. Lift is
    relative to the key's completion rate across all audiences.
    """
    audience = F.expr(f"""CASE WHEN model_offer IS NULL THEN 'fallback'
                 WHEN model_offer = {OFFER_KEY} THEN 'recommended' ELSE 'other' END""")
    over_offer_key = f"OVER (PARTITION BY {OFFER_KEY})"
    return (
        join_offers(
            journeys.join(best_offers, "customer_id"),
            offers.filter(is_redeemable()),
            [OFFER_KEY],
        )
        .groupBy(OFFER_KEY, audience.alias("audience"))
        .agg(
            F.count("*").alias("n_receipts"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.expr(f"count_if({_VIEWED}) AS viewed"),
            F.expr(f"count_if({_COMPLETED}) AS completed"),
            from_cents(F.sum(to_cents("transaction_amount"))).alias("spend"),
        )
        .selectExpr(
            *(OFFER_KEY, "audience", "n_receipts", "n_customers"),
            "viewed / n_receipts AS view_rate",
            "completed / n_receipts AS completion_rate",
            "spend / n_customers AS avg_spend_per_customer",
            "try_divide(completed / n_receipts,"
            f" sum(completed) {over_offer_key} / sum(n_receipts) {over_offer_key})"
            " AS completion_lift",
        )
    )
