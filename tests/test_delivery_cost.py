"""Tests that a delivery reprocesses only affected rows, not each customer's full history."""

from offerloom.operators.events import valid_events
from offerloom.operators.offers import expand_offers
from offerloom.sources.revised_table import VersionedTable
from offerloom.sources.schemas import OFFERS_SCHEMA
from offerloom.sources.storage import create_local_df
from offerloom.streaming import deliveries
from tests.support import assert_rows_equal, table


def test_attributes_only_offers_completed_in_affected_hours(
    spark, tmp_path, monkeypatch
):
    def make_completion_events(offer_id: str, hour: int):
        rows = [
            ("offer received", offer_id),
            ("offer completed", offer_id),
            ("transaction", "5"),
        ]
        events_df = table(spark, rows, "event string, payload string").selectExpr(
            "'c1' AS person",
            "event",
            f"{hour}L AS time",
            "map('payload', payload) AS value",
        )
        return valid_events(events_df)

    def attribution_spy(hours_df):
        attributed_offer_ids.append({row.offer_id for row in hours_df.collect()})
        return original_fn(hours_df)

    attributed_offer_ids = []
    original_fn = deliveries.attribute_completions
    monkeypatch.setattr(deliveries, "attribute_completions", attribution_spy)
    mart = deliveries.IncrementalMart(spark, str(tmp_path))
    offers_df = expand_offers(create_local_df(spark, [], OFFERS_SCHEMA))
    mart.apply(1, make_completion_events("early", 1), offers_df)
    mart.apply(2, make_completion_events("late", 9), offers_df)
    assert attributed_offer_ids == [{"early"}, {"late"}]
    assert_rows_equal(
        mart.read().select("offer_id", "offer_received_time"),
        [("early", 1), ("late", 9)],
    )


def test_ranking_only_replaced_keys_returns_latest_rows(spark, tmp_path):
    revisions = [
        [("a", 1), ("a", 2), ("b", 3), ("b", 3)],
        [("a", 4), ("c", 5)],
        [("c", 6)],
    ]
    revision_dfs = [table(spark, rows, "key string, value int") for rows in revisions]
    versioned_table = VersionedTable(
        spark, str(tmp_path), revision_dfs[0].schema, ["key"]
    )
    for version, df in enumerate(revision_dfs):
        versioned_table.write(df, version)
    assert_rows_equal(
        versioned_table.read_seldom_replaced(), [("a", 4), ("b", 3), ("b", 3), ("c", 6)]
    )
