"""Tests for query plan properties that matter at cluster scale, checked on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.cli import discover_jobs
from offerloom.operators import events
from offerloom.operators.behaviour import (
    ledger_from_log,
    ledger_from_mart,
    tiered_activity,
)
from offerloom.operators.joins import broadcast_if_few_rows, broadcast_if_small
from offerloom.operators.offers import expand_offers
from offerloom.operators.running_totals import (
    MAX_VALUE_SLICES,
    slice_count,
    value_slices,
)
from offerloom.plans.campaign import Campaign
from offerloom.sources.schemas import OFFERS_SCHEMA
from offerloom.sources.storage import create_local_df, materialize
from tests import campaigns
from tests.support import settings


@pytest.fixture(autouse=True)
def nothing_counts_as_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _get_final_plan(df: DataFrame) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def _get_max_partition_size(df: DataFrame) -> int:
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


def _make_single_customer_events(
    spark, n_rows: int, hour: str, amount: str
) -> DataFrame:
    events_df = spark.range(n_rows, numPartitions=8).selectExpr(
        "'c1' AS person",
        "'transaction' AS event",
        f"bigint({hour}) AS time",
        f"map('amount', string({amount})) AS value",
    )
    return events.valid_events(events_df)


@pytest.mark.parametrize(
    "name, log_scans",
    [
        ("encode_features", 1),
        ("label_receipts", 1),
        ("attribution_audit", 1),
        ("campaign_kpis", 1),
        ("rank_offers", 1),
        ("approx_offer_reach", 1),
        ("receipt_journeys", 2),
        ("engagement_count_once", 2),
        ("precision_recall_curve", 0),
    ],
)
def test_jobs_avoid_python_udfs_cross_joins_and_extra_scans(
    spark, small_data, name, log_scans
):
    plan = _get_final_plan(discover_jobs()[name](spark, small_data))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert plan.count("FileScan parquet [person") == log_scans


def test_extract_transactions_scans_event_log_once(spark, small_data):
    transactions_df = events.extract_transactions(
        Campaign(spark, small_data).events, copies_per_block=1
    )
    assert _get_final_plan(transactions_df).count("FileScan parquet") == 1


def test_top_prospects_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = _get_final_plan(discover_jobs()["top_prospects"](spark, small_data))
    assert "EqualTo(y_predict,1)" in plan and "y_test" not in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_labels_and_features_share_one_event_log_scan(spark, small_data):
    assert (
        _get_final_plan(Campaign(spark, small_data).examples).count(
            "FileScan parquet [person"
        )
        == 1
    )


def test_skewed_customer_aggregates_to_one_row_per_hour_and_difficulty_tier(spark):
    catalogue = [*campaigns.OFFERS, ("hard", "bogo", 1000, 1, 1.0, [])]
    offers_df = expand_offers(create_local_df(spark, catalogue, OFFERS_SCHEMA))
    skewed_df = _make_single_customer_events(
        spark, 70_000, hour="id % 7", amount="id DIV 50"
    )
    ledger_df = ledger_from_log(tiered_activity(skewed_df, offers_df), offers_df)
    assert _get_max_partition_size(ledger_df) == 7 * 5
    purchases_by_tier = dict(ledger_df.groupBy("tier").sum("purchases").collect())
    assert purchases_by_tier == {0: 250, 5: 250, 10: 100, 12: 49_400, 1000: 20_000}


def test_only_completed_mart_rows_are_shuffled_by_transaction_id(spark, small_data):
    campaign = Campaign(spark, small_data)
    mart_df = materialize(discover_jobs()["transaction_engagement"](spark, small_data))
    plan = _get_final_plan(ledger_from_mart(mart_df, campaign.events, campaign.offers))
    (shuffle_input_plan,) = plan.split("Exchange hashpartitioning(transaction_id")[1:]
    assert re.search(
        r"Filter .*offer_completed#\d+ = 1", shuffle_input_plan.split("FileScan")[0]
    )


def test_slice_count_is_capped_with_many_shuffle_partitions(spark):
    df = spark.range(50_000).selectExpr("double(id) AS x")
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        slice_col = value_slices(df, "x")
    assert df.select(slice_col).distinct().count() <= MAX_VALUE_SLICES


def test_heavily_duplicated_purchase_is_expanded_across_partitions(spark):
    duplicates_df = _make_single_customer_events(spark, 40_000, hour="5", amount="2")
    assert (
        _get_max_partition_size(
            events.extract_transactions(duplicates_df, copies_per_block=100)
        )
        < 10_000
    )


def test_slices_stay_balanced_for_skewed_scores(spark):
    skewed_score_expr = "if(id % 3 = 0, id / 32000, 0.5D + id * 1e-14) AS score"
    scores_df = spark.range(32_000).selectExpr(skewed_score_expr)
    sizes = scores_df.groupBy(value_slices(scores_df, "score")).count().collect()
    assert max(row[1] for row in sizes) <= 2 * 32_000 / slice_count(spark)


def test_broadcasts_only_tables_within_size_limits(spark, small_data):
    campaign = Campaign(spark, small_data)
    counts_df = campaign.events.groupBy("offer_id").count()

    def is_broadcast(right_df: DataFrame) -> bool:
        return "BroadcastHashJoin" in _get_final_plan(
            campaign.events.join(right_df, "offer_id")
        )

    assert is_broadcast(broadcast_if_small(campaign.offers))
    assert not is_broadcast(broadcast_if_small(campaign.offers, max_bytes=100))
    assert is_broadcast(broadcast_if_few_rows(counts_df))
    assert not is_broadcast(broadcast_if_few_rows(counts_df, max_rows=3))
