"""Attribution of views and completions to the receipts that led to them.

All operators build on :func:`~offerloom.operators.events.hourly_activity`. At that grain a
customer has at most one row per offer and campaign hour regardless of event volume, which bounds
the size of every window partition and collected list in this module.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.numeric import from_cents
from offerloom.operators.offers import join_offers

NO_TIME = -1
RECEIPT_KEY = ["customer_id", "offer_id", "offer_received_time"]
CUSTOMER_HOUR_KEY = ["customer_id", "time"]

AUDIT_CLASSES = ("no_transaction", "no_receipt", "expired", "ambiguous", "clean")

# Window specs: per customer and hour, and per customer and offer ordered by time.
OVER_CUSTOMER_HOUR = "OVER (PARTITION BY customer_id, time)"
_OFFER_WINDOW_SPEC = "PARTITION BY customer_id, offer_id ORDER BY time"
_OVER_CUMULATIVE = (
    f"OVER ({_OFFER_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
_OVER_PRECEDING = (
    f"OVER ({_OFFER_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

RECEIPT_HOUR = "if(receipts > 0, time, NULL)"
_VIEW_HOUR = "if(views > 0, time, NULL)"
_COMPLETION_HOUR = "if(completions > 0, time, NULL)"

# A backward as-of join, implemented as a running maximum. Expiry is ignored.
_LATEST_RECEIPT = f"coalesce(max({RECEIPT_HOUR}) {_OVER_CUMULATIVE}, {NO_TIME}) AS offer_received_time"


def repartition_by_customer(activity: DataFrame) -> DataFrame:
    """Repartition so that windows, aggregations and joins keyed by customer share one shuffle."""
    return activity.repartition("customer_id")


def with_latest_receipt(activity: DataFrame) -> DataFrame:
    """Add ``offer_received_time``: the latest receipt at or before each hour, or -1."""
    return activity.selectExpr("*", _LATEST_RECEIPT)


def with_view_hours(activity: DataFrame) -> DataFrame:
    """Add the latest receipt time and ``view_hours``, the count of hours with a view since then."""
    view_hours_before_receipt = (
        f"max(if(receipts > 0, view_hours - int(views > 0), 0)) {_OVER_CUMULATIVE}"
    )
    return activity.selectExpr(
        "*", _LATEST_RECEIPT, f"count({_VIEW_HOUR}) {_OVER_CUMULATIVE} AS view_hours"
    ).withColumn("view_hours", F.expr(f"view_hours - {view_hours_before_receipt}"))


def attribute_completions(offer_hours: DataFrame) -> DataFrame:
    """Return one row per customer, offer and completion ``time``, with its receipt and views.

    ``view_times`` lists the hours with a view from the receipt through the completion. If there
    is no receipt, it includes every view up to the completion.
    """
    return (
        with_latest_receipt(repartition_by_customer(offer_hours))
        .filter("views > 0 OR completions > 0")
        .groupBy(RECEIPT_KEY)
        .agg(
            F.expr(f"collect_list({_VIEW_HOUR}) AS view_times"),
            F.expr(f"collect_list({_COMPLETION_HOUR}) AS completion_times"),
        )
        .selectExpr(*RECEIPT_KEY, "explode(completion_times) AS time", "view_times")
        .withColumn(
            "view_times", F.expr("filter(view_times, viewed -> viewed <= time)")
        )
    )


def reset_if_expired(tolerance: int, **defaults: int | str) -> dict[str, Column]:
    """Build expressions that reset the named columns to their ``defaults`` in expired rows.

    A row is expired if it is more than ``tolerance`` hours past its receipt's expiry. Requires
    ``time``, ``offer_received_time`` and ``duration``. A null duration never expires.
    """
    is_expired = f"time - offer_received_time > bigint(duration) + {tolerance}"
    return {
        name: F.expr(
            f"if(offer_received_time != {NO_TIME} AND {is_expired}, {default}, {name})"
        )
        for name, default in defaults.items()
    }


def clear_expired_attribution(
    completions: DataFrame, offers: DataFrame, tolerance: int = 0
) -> DataFrame:
    """Clear the receipt and views of completions more than ``tolerance`` hours past expiry.

    Offers missing from the catalogue never expire.
    """
    reset_columns = reset_if_expired(
        tolerance, offer_received_time=NO_TIME, view_times="array()"
    )
    with_duration = join_offers(completions, offers, ["duration"], "left")
    return with_duration.withColumns(reset_columns).select(completions.columns)


def drop_late_completions(
    activity: DataFrame, offers: DataFrame, tolerance: int
) -> DataFrame:
    """Zero the hourly completion counts that :func:`clear_expired_attribution` treats as late."""
    with_duration = join_offers(
        with_latest_receipt(activity), offers, ["duration"], "left"
    )
    return with_duration.withColumns(reset_if_expired(tolerance, completions=0)).select(
        activity.columns
    )


def label_receipts(activity: DataFrame) -> DataFrame:
    """Return one row per distinct receipt and attributed completion hour.

    A completion counts only if the customer made a purchase in the same hour. A receipt with no
    completions gets one row, with ``offer_completed`` 0 and ``offer_completed_time`` -1. Apply
    :func:`repartition_by_customer` to the input to avoid further shuffles.
    """
    is_completed = (
        f"completions > 0 AND sum(purchases) {OVER_CUSTOMER_HOUR} > 0 AS completed"
    )
    receipts_and_completions = activity.selectExpr("*", is_completed).filter(
        "receipts > 0 OR completed"
    )
    # Only receipts and valid completions remain, so if the next row is not a receipt, it is a
    # completion of the current receipt.
    completed_later = (
        f"lead(receipts, 1, 1) OVER ({_OFFER_WINDOW_SPEC}) = 0 AS completed_later"
    )
    return (
        receipts_and_completions.selectExpr("*", _LATEST_RECEIPT, completed_later)
        .filter(
            f"offer_received_time != {NO_TIME} AND (completed OR NOT completed_later)"
        )
        .selectExpr(
            *RECEIPT_KEY,
            "int(completed) AS offer_completed",
            f"if(completed, time, {NO_TIME}) AS offer_completed_time",
        )
    )


def expiry_sensitivity(
    labels: DataFrame, offers: DataFrame, tolerances: Sequence[int]
) -> DataFrame:
    """Count receipts completed in time, per ``tolerance`` and catalogue offer that was sent.

    ``labels`` come from :func:`label_receipts` with expiry ignored. Only a receipt's first
    completion is checked. All tolerances are computed in one pass, and the results are exploded
    only after aggregating to one row per offer.
    """
    hours_to_complete = (
        "min(if(offer_completed = 1, offer_completed_time - offer_received_time, NULL))"
    )
    receipts = labels.groupBy(RECEIPT_KEY).agg(F.expr(hours_to_complete).alias("hours"))
    counts = [
        F.struct(
            F.lit(tolerance).alias("tolerance"),
            F.expr(f"count_if(hours <= bigint(duration) + {tolerance})").alias(
                "n_in_time"
            ),
        )
        for tolerance in sorted(set(tolerances))
    ]
    return (
        join_offers(receipts, offers, ["duration"])
        .groupBy("offer_id")
        .agg(
            F.count("*").alias("n_receipts"),
            F.count("hours").alias("n_completed"),
            F.array(*counts).alias("counts"),
        )
        .select("offer_id", "n_receipts", "n_completed", F.inline("counts"))
        .withColumn("completion_rate", F.col("n_in_time") / F.col("n_receipts"))
    )


def audit_attribution(activity: DataFrame, offers: DataFrame) -> DataFrame:
    """Count each catalogue offer's distinct completions by attribution quality.

    A completion gets the first matching class: no purchase in its hour, no earlier receipt,
    latest receipt expired, previous receipt also still active, or clean.
    """
    superseded_receipt = (
        f"if(receipts > 0, max({RECEIPT_HOUR}) {_OVER_PRECEDING}, NULL) AS superseded"
    )
    completions = (
        repartition_by_customer(activity)
        .selectExpr("*", f"sum(purchases) {OVER_CUSTOMER_HOUR} > 0 AS bought")
        .filter("receipts > 0 OR completions > 0")
        .selectExpr("*", _LATEST_RECEIPT, superseded_receipt)
        .selectExpr("*", f"max(superseded) {_OVER_CUMULATIVE} AS previous_receipt")
        .filter("completions > 0")
    )
    audit_class = F.expr(f"""CASE WHEN NOT bought THEN 'no_transaction'
                 WHEN offer_received_time = {NO_TIME} THEN 'no_receipt'
                 WHEN time - offer_received_time > duration THEN 'expired'
                 WHEN time - previous_receipt <= duration THEN 'ambiguous'
                 ELSE 'clean' END""")
    counts = (
        join_offers(completions, offers, ["duration"])
        .withColumn("verdict", audit_class)
        .groupBy("offer_id")
        .agg(
            F.count("*").alias("completions"),
            *[
                F.expr(f"count_if(verdict = '{name}') AS {name}")
                for name in AUDIT_CLASSES
            ],
        )
    )
    return (
        offers.select("offer_id")
        .join(counts, "offer_id", "left")
        .fillna(0)
        .withColumn("clean_share", F.try_divide("clean", "completions"))
    )


def receipt_journeys(
    offer_hours: DataFrame, purchase_hours: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return :func:`receipt_windows` with the purchase count and amount for each window."""
    return _with_spend_in_window(receipt_windows(offer_hours, offers), purchase_hours)


def receipt_windows(offer_hours: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the first view and completion in the validity window of each catalogue offer receipt.

    The window ends at expiry, or in the hour before the same offer is received again.
    """
    return (
        with_latest_receipt(join_offers(offer_hours, offers, ["duration"]))
        .filter(f"offer_received_time != {NO_TIME}")
        .groupBy(*RECEIPT_KEY, "duration")
        .agg(
            F.expr(f"min({_VIEW_HOUR}) AS viewed"),
            F.expr(f"min({_COMPLETION_HOUR}) AS completed"),
        )
        .withColumn("time", F.col("offer_received_time"))
        .selectExpr(
            "*",
            f"least(time + duration, lead(time) OVER ({_OFFER_WINDOW_SPEC}) - 1) AS window_end",
        )
        .selectExpr(
            *RECEIPT_KEY,
            "window_end",
            f"if(viewed <= window_end, viewed, {NO_TIME}) AS first_viewed_time",
            f"if(completed <= window_end, completed, {NO_TIME}) AS first_completed_time",
        )
    )


def _with_spend_in_window(windows: DataFrame, purchase_hours: DataFrame) -> DataFrame:
    """Sum the purchases in each window without a range join.

    Window boundaries are unioned with the customer's hourly purchases and ordered by time. Each
    window's total is the running total at its end minus the running total just before its start.
    """
    boundaries = windows.selectExpr(
        "*",
        """stack(2, -1, offer_received_time - 1,
                     1, greatest(window_end, offer_received_time - 1)) AS (sign, time)""",
    )
    running_totals = {
        name: F.expr(
            f"coalesce(sum({name}) OVER (PARTITION BY customer_id ORDER BY time), 0)"
        )
        for name in ("purchases", "spend_cents")
    }
    return (
        boundaries.unionByName(purchase_hours, allowMissingColumns=True)
        .withColumns(running_totals)
        .filter("sign IS NOT NULL")
        .groupBy(windows.columns)
        .agg(
            F.expr("sum(sign * purchases) AS transaction_cnt"),
            from_cents(F.expr("sum(sign * spend_cents)")).alias("transaction_amount"),
        )
    )
