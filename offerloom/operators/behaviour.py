"""Lifetime customer behaviour features: spend and offer response.

Most features are defined on the rows of the engagement mart, which repeats a purchase for each
completed offer and view hour. They are aggregated from a *ledger*, an intermediate table of
weighted rows built from either a stored mart or the event log. Its columns include:

``purchases``, ``completing``, ``direct``
    Purchases, each counted once, and whether they completed an offer and met its difficulty alone.
``mart_cents``
    Spend, counted once for each mart row.
``completed_rows``, ``viewed``, ``offer_received_time``
    The number of completed mart rows, whether they have a view, and their receipt time.
``receipts``, ``views``, ``completions``
    Offer event counts from the log.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.numeric import to_cents
from offerloom.operators.attribution import (
    NO_TIME,
    RECEIPT_HOUR,
    OVER_CUSTOMER_HOUR,
    reset_if_expired,
    with_view_hours,
)
from offerloom.operators.events import (
    OFFER_COUNTS,
    OFFER_EVENTS,
    hourly_activity,
    is_kind,
)
from offerloom.operators.offers import CHANNELS, INFORMATIONAL, join_offers
from offerloom.session import repartition_with_min_tasks
from offerloom.sources.schemas import OFFER_ATTRIBUTES_SCHEMA

# Builds the SQL for the "sum", "min" or "max" of an expression over ledger rows.
Aggregate = Callable[[str, str], str]

EVENTS_PER_TASK = 250_000
MAX_SUMMED_DURATIONS = 32

# Labels for offer types and stages in feature names.
_TYPE_NAMES = {"bogo": "bogo", INFORMATIONAL: "info", "discount": "discount"}
_STAGE_NAMES = {"receipts": "received", "views": "viewed", "completions": "completed"}


def _safe_divide_sql(
    numerator: str, denominator: str, places: int | None = None
) -> str:
    """Build division SQL, optionally rounded like ``round_half_even``; null for a zero divisor."""
    quotient = f"try_divide({numerator}, {denominator})"
    return quotient if places is None else f"rint({quotient} * 1e{places}) / 1e{places}"


def median_from_sums(aggregate: Aggregate, durations: Sequence[int]) -> str:
    """Build SQL for the median duration from cumulative counts of completed rows per duration."""
    cumulative_counts = {
        hours: aggregate(
            "sum", f"if(coalesce(duration, 0) <= {hours}, completed_rows, 0)"
        )
        for hours in durations
    }

    def build_median_bound(comparison: str) -> str:
        condition = f"{comparison} greatest({cumulative_counts[durations[-1]]}, 1)"
        return f"CASE {' '.join(f'WHEN 2 * {n} {condition} THEN {hours}L' for hours, n in cumulative_counts.items())} END"

    return f"({build_median_bound('>=')} + {build_median_bound('>')}) / 2"


def feature_definitions(aggregate: Aggregate, median_duration: str) -> dict[str, str]:
    """Build SQL for each feature from ledger sums, minima and maxima; null where undefined."""
    sum_sql = partial(aggregate, "sum")

    def build_mean_interval(hour: str, count: str) -> str:
        """Build SQL for the mean interval as (max - min) / (count - 1), which avoids a sort."""
        return _safe_divide_sql(
            f"{aggregate('max', hour)} - {aggregate('min', hour)}", f"{count} - 1"
        )

    purchases = sum_sql("purchases")
    receipts = sum_sql("receipts")
    views = sum_sql("views")
    completing_purchases = sum_sql("if(completing, purchases, 0)")
    other_purchases = sum_sql("if(completing, 0, purchases)")
    direct_purchases = sum_sql("if(completing AND direct, purchases, 0)")
    spend = f"{sum_sql('mart_cents')} / 100"
    completing_spend = f"{sum_sql('if(completing, mart_cents, 0)')} / 100"
    other_spend = f"{sum_sql('if(completing, 0, mart_cents)')} / 100"
    completed_rows = sum_sql("completed_rows")
    reward = f"double({sum_sql('reward * completed_rows')})"
    counts_by_type = {
        f"num_{type_name}_offer_{stage}": sum_sql(
            f"if(offer_type = '{offer_type}', {count}, 0)"
        )
        for count, stage in _STAGE_NAMES.items()
        for offer_type, type_name in _TYPE_NAMES.items()
    }
    info_receipts = counts_by_type["num_info_offer_received"]
    first_receipt = aggregate("min", RECEIPT_HOUR)
    return {
        "transaction_amount": spend,
        "transaction_cnt": purchases,
        "transaction_aos": _safe_divide_sql(spend, purchases, places=2),
        "transaction_oc_amount": completing_spend,
        "transaction_aos_oc": _safe_divide_sql(completing_spend, completing_purchases),
        "transaction_no_oc_amount": other_spend,
        "transaction_aos_no_oc": _safe_divide_sql(other_spend, other_purchases),
        "num_transactions_no_oc": other_purchases,
        "num_transactions_oc_direct": direct_purchases,
        "num_transactions_oc_indirect": f"{completing_purchases} - {direct_purchases}",
        "percent_oc_direct_transactions": _safe_divide_sql(
            direct_purchases, purchases, places=4
        ),
        "avg_hrs_bw_transactions": build_mean_interval(
            "if(purchases > 0, time, NULL)", f"{other_purchases} + {completed_rows}"
        ),
        "num_offer_received": receipts,
        "num_offer_viewed": views,
        **counts_by_type,
        "num_offer_completed": completed_rows,
        "num_offer_completed_viewed": sum_sql("if(viewed, completed_rows, 0)"),
        "num_offer_completed_not_viewed": sum_sql("if(viewed, 0, completed_rows)"),
        **{
            f"num_oc_ch_{channel}": sum_sql(f"ch_{channel} * completed_rows")
            for channel in CHANNELS
        },
        "offer_view_rate": _safe_divide_sql(views, receipts, places=2),
        "offer_completion_rate": _safe_divide_sql(
            completed_rows, f"{receipts} - {info_receipts}", places=2
        ),
        "info_view_rate": _safe_divide_sql(
            counts_by_type["num_info_offer_viewed"], info_receipts
        ),
        "total_reward_amount": reward,
        "avg_reward_per_oc_transaction": _safe_divide_sql(
            reward, completing_purchases, places=2
        ),
        "median_offer_duration": median_duration,
        "avg_offer_completion_time": _safe_divide_sql(
            sum_sql("double(time - offer_received_time) * completed_rows"),
            completed_rows,
        ),
        # A single receipt has no interval, so fall back to its time since the campaign start.
        "avg_offer_received_freq": (
            f"if({receipts} = 1, {first_receipt}, {build_mean_interval(RECEIPT_HOUR, receipts)})"
        ),
    }


def _plain_aggregate(function: str, value: str) -> str:
    return f"{function}({value})"


# Each feature as an aggregate over all of a customer's ledger rows. The median keeps one counter
# per distinct duration, and the catalogue has only a few of those.
FEATURE_DEFINITIONS = feature_definitions(
    _plain_aggregate, "percentile(coalesce(duration, 0), 0.5, completed_rows)"
)
ALL_FEATURES = tuple(FEATURE_DEFINITIONS)


def _highest_difficulty_met_sql(
    difficulties: Sequence[int], default: str = "NULL"
) -> str:
    """Build SQL that binary-searches ascending ``difficulties`` for the highest an amount meets."""
    if not difficulties:
        return default
    mid = len(difficulties) // 2
    upper = _highest_difficulty_met_sql(difficulties[mid + 1 :], str(difficulties[mid]))
    lower = _highest_difficulty_met_sql(difficulties[:mid], default)
    return f"if(amount_cents >= {100 * difficulties[mid]}L, {upper}, {lower})"


def tiered_activity(
    events: DataFrame, offers: DataFrame, n_events: int = 0
) -> DataFrame:
    """Return hourly activity partitioned by customer, with purchases grouped by ``tier``.

    Amounts are only compared with difficulties, so a purchase's tier is the highest catalogue
    difficulty it meets. This limits each customer to one row per hour for each offer and each
    distinct difficulty, regardless of event volume or spend. ``n_events``, the log's row count,
    only affects the number of partitions.
    """
    difficulties = {
        row.difficulty for row in offers.select("difficulty").distinct().collect()
    }
    tier = F.expr(_highest_difficulty_met_sql(sorted({0, *difficulties} - {None})))
    activity = hourly_activity(events.withColumn("tier", tier), "tier")
    # Pack the counts into one array so column pruning is the same for every consumer. All
    # branches of the query plan can then reuse one scan of the log and one shuffle.
    key_cols = activity.columns[:3]
    count_cols = activity.columns[3:]
    packed = activity.select(*key_cols, F.array(*count_cols).alias("counts"))
    packed = repartition_with_min_tasks(
        packed, n_events / EVENTS_PER_TASK, "customer_id"
    )
    return packed.selectExpr(
        *key_cols, *[f"counts[{i}] AS {name}" for i, name in enumerate(count_cols)]
    )


def ledger_from_log(
    activity: DataFrame, offers: DataFrame, expiry_tolerance: int | None = None
) -> DataFrame:
    """Build the ledger from :func:`tiered_activity`, counting mart rows without generating them."""
    activity = with_view_hours(activity)
    rows_per_purchase = "if(completions > 0, greatest(view_hours, 1), 0)"
    max_difficulty = "max(if(completions > 0, coalesce(difficulty, 0), NULL))"
    enriched = join_offers(
        activity, offers, ["offer_type", *OFFER_ATTRIBUTES_SCHEMA.names], "left"
    )
    if expiry_tolerance is not None:
        reset_columns = reset_if_expired(
            expiry_tolerance, offer_received_time=NO_TIME, view_hours=0
        )
        enriched = enriched.withColumns(reset_columns)
    return enriched.selectExpr(
        "*",
        f"sum(completions) {OVER_CUSTOMER_HOUR} > 0 AS completing",
        f"tier >= {max_difficulty} {OVER_CUSTOMER_HOUR} AS direct",
        f"spend_cents * greatest(sum({rows_per_purchase}) {OVER_CUSTOMER_HOUR}, 1) AS mart_cents",
        f"{rows_per_purchase} * sum(purchases) {OVER_CUSTOMER_HOUR} AS completed_rows",
        "view_hours > 0 AS viewed",
    )


def ledger_from_offer_events(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Build a ledger of offer events only, sufficient for their count and interval features."""
    offer_events = events.filter(is_kind(*OFFER_EVENTS))
    return join_offers(offer_events, offers, ["offer_type"], "left").select(
        "customer_id",
        "time",
        "offer_type",
        *[
            is_kind(kind).cast("bigint").alias(name)
            for name, kind in OFFER_COUNTS.items()
        ],
    )


def ledger_from_mart(
    mart: DataFrame, events: DataFrame, offers: DataFrame
) -> DataFrame:
    """Build the ledger from mart rows, counting each purchase on its highest-difficulty row.

    Most purchases complete no offer and already have a single row, so only the rest are ranked.
    """
    difficulty_rank = (
        "row_number() OVER (PARTITION BY transaction_id ORDER BY difficulty DESC)"
    )
    is_first = f"bigint({difficulty_rank} = 1) AS purchases"
    completed = mart.filter("offer_completed = 1").selectExpr("*", is_first)
    mart_rows = (
        mart.filter("offer_completed = 0")
        .selectExpr("*", "1L AS purchases")
        .union(completed)
    )
    purchases = mart_rows.withColumnRenamed("transaction_time", "time").withColumns(
        {
            "completing": F.expr("offer_completed = 1"),
            "direct": F.expr("transaction_amount >= difficulty"),
            "mart_cents": to_cents("transaction_amount"),
            "completed_rows": F.expr("bigint(offer_completed)"),
            "viewed": F.expr("offer_viewed = 1"),
        }
    )
    return purchases.unionByName(
        ledger_from_offer_events(events, offers), allowMissingColumns=True
    )


def add_behaviour_features(
    customers: DataFrame,
    ledger: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    durations: Sequence[int] = (),
) -> DataFrame:
    """Add the named behaviour features to ``customers``, using 0 for customers with no events.

    If the ledger's distinct ``durations`` are provided and few, the median is computed from one
    sum per duration. Spark's percentile gives the same result but adds a sort of the whole ledger.
    """
    definitions = FEATURE_DEFINITIONS
    if 0 < len(durations) <= MAX_SUMMED_DURATIONS:
        definitions = feature_definitions(
            _plain_aggregate, median_from_sums(_plain_aggregate, durations)
        )
    aggregates = [F.expr(f"{definitions[name]} AS {name}") for name in features]
    totals = ledger.groupBy("customer_id").agg(*aggregates)
    return customers.join(totals, "customer_id", "left").fillna(0, list(features))
