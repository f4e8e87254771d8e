"""Tests that incremental tables stay compact, prunable and correct after many micro-batches."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.operators.events import valid_events
from offerloom.sources.tables import FILES_PER_BATCH_KEY
from offerloom.streaming.history import ActivityHistory
from tests.support import assert_rows_equal, settings, table, write_table

N_BATCHES = 50


@pytest.fixture(autouse=True)
def small_batches(spark):
    overrides = {
        FILES_PER_BATCH_KEY: "1",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, overrides):
        yield


def _count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    parquet_scans = [
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_history_lookup_prunes_by_customer_and_hour(spark, tmp_path):
    events_df = spark.range(160_000).selectExpr(
        "string(id % 2000) AS person",
        "if(id DIV 2000 % 10 = 0, 'offer received', 'transaction') AS event",
        "id DIV 2000 * 17 AS time",
        "map('payload', '1') AS value",
    )
    history = ActivityHistory(spark, str(tmp_path))
    with settings(spark, {"parquet.page.row.count.limit": "200"}):
        for batch_id in range(8):
            history.add(
                valid_events(events_df.filter(F.expr("time DIV 170") == batch_id)),
                batch_id,
            )
    keys_df = table(spark, [("7", 17 * 75)], "customer_id string, time long")
    assert_rows_equal(
        history.purchase_hours(keys_df).select("time", "purchases"), [(17 * 75, 1)]
    )
    assert history.offer_hours(keys_df).count() == 8
    assert _count_scanned_rows(history.purchase_hours(keys_df)) < 1_600
    assert _count_scanned_rows(history.offer_hours(keys_df)) < 8_000
