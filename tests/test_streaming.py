"""Tests that streaming output matches batch output regardless of micro-batch boundaries or restarts."""

from pathlib import Path

import pytest

from offerloom.operators.activity import hourly_totals
from offerloom.operators.events import valid_events
from offerloom.plans import live
from offerloom.sources.revised_table import VersionedTable
from offerloom.sources.tables import FILES_PER_BATCH_KEY, InputTables
from offerloom.streaming.deliveries import IncrementalMart, ProfileStore
from offerloom.streaming.ingest import get_quarantine_table
from offerloom.streaming.sinks import build_live_aggregate
from tests import campaigns
from tests.campaigns import bought, completed, received, viewed
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    settings,
    write_table,
)


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    with settings(
        spark, {FILES_PER_BATCH_KEY: "1", "spark.sql.shuffle.partitions": "2"}
    ):
        yield


def _inject_failure_after_write(
    patch: pytest.MonkeyPatch, fail_at_revision: int
) -> None:
    """Raise after the given revision is written, before the job can checkpoint its progress."""
    original_write = VersionedTable.write

    def write_then_fail(table, df, revision):
        was_written = original_write(table, df, revision)
        if revision == fail_at_revision:
            raise InterruptedError("stopped for the test")
        return was_written

    patch.setattr(VersionedTable, "write", write_then_fail)


def _run_with_failure_and_restart(
    spark, monkeypatch, job, data_dir: Path, table_name: str, rows: list[tuple]
):
    """Split ``rows`` into three files. Fail the job on the second, then add the third and restart."""
    write_table(data_dir, table_name, rows[0::3], "0")
    write_table(data_dir, table_name, rows[1::3], "1")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        _inject_failure_after_write(patch, 1)
        job(spark, str(data_dir), str(data_dir / "out"))
    write_table(data_dir, table_name, rows[2::3], "2")
    return job(spark, str(data_dir), str(data_dir / "out"))


@pytest.mark.parametrize(
    "job, streamed, statement",
    [
        (live.stream_hourly_counts, "campaign_events", "hourly_totals"),
        (live.stream_offer_funnel, "campaign_events", "offer_stage_rates"),
        (live.stream_customer_totals, "campaign_events", "customer_totals"),
        (live.stream_receipt_labels, "campaign_events", "label_receipts"),
        (live.stream_best_offer, "prediction_log", "best_offer"),
    ],
)
def test_stream_matches_batch_after_restart(
    spark, tmp_path, monkeypatch, job, streamed, statement
):
    tables = campaigns.make_messy_campaign()
    rows = tables.pop(streamed)
    campaigns.write(tmp_path, tables)
    result_df = _run_with_failure_and_restart(
        spark, monkeypatch, job, tmp_path, streamed, rows
    )
    assert_matches_sql(result_df, tmp_path, statement)


def test_running_stream_processes_new_files(spark, tmp_path):
    write_table(tmp_path, "campaign_events", [bought("a", "1.10", 7)], "0")
    events_df = valid_events(
        InputTables(spark, str(tmp_path)).stream("campaign_events")
    )
    hourly_agg = build_live_aggregate(
        hourly_totals(events_df), str(tmp_path / "out"), ["time"]
    )
    query = hourly_agg.start(every="1 second")
    try:
        query.processAllAvailable()
        assert_rows_equal(hourly_agg.table.read(), [(7, 0, 0, 0, 1, 1.1)])
        write_table(
            tmp_path,
            "campaign_events",
            [bought("b", "2.20", 7), viewed("b", "x", 0)],
            "1",
        )
        query.processAllAvailable()
        assert_rows_equal(
            hourly_agg.table.read(), [(7, 0, 0, 0, 2, 3.3), (0, 0, 1, 0, 0, 0.0)]
        )
    finally:
        query.stop()


def test_ingest_writes_each_line_exactly_once_after_restart(
    spark, small_data, tmp_path, monkeypatch
):
    lines = spark.read.parquet(f"{small_data}/feed_lines.parquet").collect()
    job = live.stream_event_ingest
    result_df = _run_with_failure_and_restart(
        spark, monkeypatch, job, tmp_path, "feed_lines", lines
    )
    assert_matches_sql(result_df, tmp_path, "parsed_event_lines")

    validation_pdf = run_sql(tmp_path, "judged_lines").to_pandas()
    rejected_pdf = validation_pdf.query(
        "feed == 'events' and not accepted and not blank"
    )
    quarantine_df = get_quarantine_table(
        spark, str(tmp_path / "out" / "live_events")
    ).read()
    assert_rows_equal(
        quarantine_df.select("line_id"), rejected_pdf[["line_id"]].values.tolist()
    )


@pytest.mark.usefixtures("small_forests")
def test_scores_each_receipt_exactly_once_after_restart(spark, tmp_path, monkeypatch):
    tables = campaigns.make_messy_campaign()
    rows = tables.pop("campaign_events")
    campaigns.write(tmp_path, {**tables, "model_specs": tables["model_specs"][:1]})
    job = live.stream_score_receipts
    scores_df = _run_with_failure_and_restart(
        spark, monkeypatch, job, tmp_path, "campaign_events", rows
    )
    receipts_pdf = run_sql(tmp_path, "distinct_receipts").to_pandas()
    assert_rows_equal(
        scores_df.select("customer_id", "offer_id", "offer_received_time"),
        receipts_pdf.query(
            "offer_id == 'a' and customer_id != 'stranger'"
        ).values.tolist(),
    )


def test_late_events_update_mart_incrementally(spark, tmp_path):
    deliveries = [
        ([bought("c", "9", 20, 1), viewed("c", "bogo5", 5, 1)], [("no-offer", -1, -1)]),
        ([completed("c", "bogo5", 20, 2)], [("bogo5", -1, 5)]),
        ([received("c", "bogo5", 10, 3)], [("bogo5", 10, -1)]),
        (
            [viewed("c", "bogo5", 12, 4), bought("c", "9", 20, 4)],
            [("bogo5", 10, 12)] * 2,
        ),
    ]
    write_table(tmp_path, "offers", campaigns.OFFERS)
    transaction_ids = set()
    for file_index, (events, expected) in enumerate(deliveries):
        write_table(tmp_path, "campaign_events", events, str(file_index))
        mart_df = live.incremental_engagement(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_rows_equal(
            mart_df.select("offer_id", "offer_received_time", "offer_viewed_time"),
            expected,
        )
        transaction_ids |= {row.transaction_id for row in mart_df.collect()}
    assert len(transaction_ids) == 2


def test_delivery_retry_includes_appended_events_and_rejects_modified_events(
    spark, tmp_path, monkeypatch
):
    initial_events = [
        bought("c", "9", 20),
        bought("c", "9", 20),
        viewed("c", "bogo5", 5),
    ]
    tables = {"offers": campaigns.OFFERS, "campaign_events": initial_events}
    data_dir = campaigns.write(tmp_path, tables)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        _inject_failure_after_write(patch, 1)
        live.incremental_engagement(spark, data_dir, data_dir)
    write_table(tmp_path, "campaign_events", [completed("c", "bogo5", 20)], "1")
    mart_rows = live.incremental_engagement(spark, data_dir, data_dir).collect()
    assert [row.offer_viewed_time for row in mart_rows] == [5, 5]

    write_table(
        tmp_path, "campaign_events", [bought("c", "8", 20), *initial_events[1:]]
    )
    with pytest.raises(ValueError, match="Delivery 1 has lost or changed 1 events"):
        live.incremental_engagement(spark, data_dir, data_dir)
    assert_rows_equal(
        IncrementalMart(spark, f"{data_dir}/live_engagement_mart").read(), mart_rows
    )


def test_profile_merge_upserts_latest_valid_record(spark, tmp_path):
    existing_profiles = [
        (member_id, "F", 30, 20200101, None)
        for member_id in ("same", "moved", "absent")
    ]
    # Synthetic member records; the last one deliberately has the wrong type for age.
    lines = {
        7: '{"id": "moved", "age": 118}',
        2: '{"id": "moved", "gender": "M", "age": 31}',
        3: '{"id": "same", "gender": "F", "age": 30, "became_member_on": 20200101}',
        4: '{"id": "Same"}',
        9: '{"id": "moved", "age": "unknown"}',
    }
    write_table(tmp_path, "profiles", existing_profiles)
    write_table(
        tmp_path,
        "feed_lines",
        [(line_id, "profiles", "f", line) for line_id, line in lines.items()],
    )
    output_dir = tmp_path / "out"
    expected = [
        (*existing_profiles[0], "unchanged"),
        (*existing_profiles[2], "unchanged"),
        ("moved", None, 118, None, None, "updated"),
        ("Same", None, None, None, None, "inserted"),
    ]
    assert_rows_equal(
        live.merge_profile_feed(spark, str(tmp_path), str(output_dir)), expected
    )
    rerun_df = live.merge_profile_feed(spark, str(tmp_path), str(output_dir))
    assert_rows_equal(rerun_df, [(*row[:-1], "unchanged") for row in expected])
    assert_rows_equal(
        ProfileStore(spark, f"{output_dir}/live_profiles").read(),
        [row[:-1] for row in expected],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/quarantined_profile_lines").select("line_id"),
        [(9,)],
    )
