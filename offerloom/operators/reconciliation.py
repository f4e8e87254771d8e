"""Reconciliation of logged offer completions against those earned by customer spend."""

from pyspark.sql import DataFrame

from offerloom.operators.attribution import NO_TIME, RECEIPT_KEY, receipt_windows
from offerloom.operators.offers import is_redeemable, join_offers

_COMPLETION_KEY = ["customer_id", "offer_id", "offer_completed_time"]

_STATUS = f"""CASE
    WHEN offer_received_time = {NO_TIME} THEN 'unmatched'
    WHEN offer_completed_time = {NO_TIME} THEN if(due_time = {NO_TIME}, 'not_reached', 'unpaid')
    WHEN due_time = {NO_TIME} THEN 'unearned'
    WHEN offer_completed_time < due_time THEN 'early'
    WHEN offer_completed_time = due_time THEN 'on_time'
    ELSE 'late' END AS status"""
_REWARD_OWED = """CASE WHEN status = 'unpaid' THEN bigint(reward)
    WHEN status IN ('unearned', 'unmatched') THEN -bigint(reward) ELSE 0 END AS reward_owed"""


def with_due_time(windows: DataFrame, purchase_hours: DataFrame) -> DataFrame:
    """Add ``due_time``: the first purchase hour when in-window spend meets ``difficulty``, or -1.

    Offer windows are unioned with purchases to avoid a range join. Ordering by time gives the
    customer's cumulative spend before each window, and hence the total needed to complete it.
    Ordering by that total then finds the first purchase that reaches it.
    """
    cum_spend = "coalesce(sum(spend_cents) OVER (PARTITION BY customer_id ORDER BY time, purchases), 0)"
    by_total_desc = "PARTITION BY customer_id ORDER BY total DESC, time DESC"
    return (
        windows.selectExpr("*", "offer_received_time AS time")
        .unionByName(purchase_hours, allowMissingColumns=True)
        .selectExpr("*", f"{cum_spend} + 100L * greatest(difficulty, 0) AS total")
        .selectExpr(
            "*", f"min(if(purchases > 0, time, NULL)) OVER ({by_total_desc}) AS reached"
        )
        .filter("purchases IS NULL")
        .selectExpr(
            *windows.columns,
            f"if(reached <= window_end, reached, {NO_TIME}) AS due_time",
        )
    )


def reconcile_rewards(
    offer_hours: DataFrame, purchase_hours: DataFrame, offers: DataFrame
) -> DataFrame:
    """Assign a status to each receipt and each unmatched completion of a redeemable offer.

    ``reward_owed`` is positive for a reward that was earned but never paid, and negative for one
    paid with insufficient spend, outside any offer window, or as a duplicate within a window.
    """
    redeemable = offers.filter(is_redeemable())
    windows = join_offers(
        receipt_windows(offer_hours, redeemable), redeemable, ["difficulty"]
    )
    receipts = with_due_time(windows, purchase_hours).selectExpr(
        *RECEIPT_KEY, "first_completed_time AS offer_completed_time", "due_time"
    )
    logged = offer_hours.filter("completions > 0").withColumnRenamed(
        "time", "offer_completed_time"
    )
    joined = receipts.join(
        logged.select(_COMPLETION_KEY), _COMPLETION_KEY, "full"
    ).fillna(NO_TIME)
    return join_offers(joined, redeemable, ["reward"]).selectExpr(
        *RECEIPT_KEY, "offer_completed_time", "due_time", _STATUS, _REWARD_OWED
    )
