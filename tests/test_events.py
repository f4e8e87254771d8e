"""Tests for event validation, transaction IDs and shared column expressions."""

from pyspark.sql import functions as F

from offerloom.functions.keys import stable_hash
from offerloom.functions.literals import array_literal
from offerloom.functions.numeric import count_at_most, round_half_even
from offerloom.operators import events
from offerloom.sources.schemas import EVENT_LOG_SCHEMA
from offerloom.sources.storage import create_local_df
from tests.campaigns import bought, received
from tests.support import assert_rows_equal, table


def test_each_event_is_valid_or_has_rejection_reason(spark):
    cases = [
        (bought("a", "0.1", 0), None),
        (received("a", "12,5", 1), None),
        (bought(None, "1", 2), "missing person"),
        (("a", "transaction ", 3, {"amount": "1"}, 1), "unknown event kind"),
        (bought("a", "1", -4), "missing or negative time"),
        (bought("a", "1", None), "missing or negative time"),
        (("a", "offer viewed", 6, {}, 1), "missing payload"),
        (("a", "offer viewed", 7, None, 1), "missing payload"),
        (("a", "offer viewed", 8, {"promo": None, "note": "x"}, 1), "missing payload"),
        (bought("a", "1.50\n", 9), "malformed amount"),
        (bought("a", "1.505", 10), "malformed amount"),
    ]
    events_df = create_local_df(spark, [row for row, _ in cases], EVENT_LOG_SCHEMA)
    assert_rows_equal(
        events.filter_invalid_events(events_df).select("time", "reason"),
        [(row[2], reason) for row, reason in cases if reason],
    )
    assert_rows_equal(
        events.valid_events(events_df.drop("batch_no")).select(
            "time", "offer_id", "amount_cents"
        ),
        [(0, None, 10), (1, "12,5", None)],
    )


def test_transaction_ids_are_unique_and_independent_of_partitioning(spark):
    rows = [bought("kiosk", "2.50", 5)] * 21 + [bought("kiosk", "2.5", 5, batch=2)] * 5
    valid_df = events.valid_events(
        create_local_df(spark, [*rows, bought("b", "1", 5)], EVENT_LOG_SCHEMA)
    )
    single_block_rows = events.extract_transactions(valid_df).collect()
    assert (
        len({row.transaction_id for row in single_block_rows})
        == len(single_block_rows)
        == 27
    )
    assert_rows_equal(
        events.extract_transactions(valid_df.repartition(3), copies_per_block=5),
        single_block_rows,
    )


def test_round_half_even_scales_before_rounding(spark):
    df = table(spark, [(0.125,), (0.375,), (1.015,), (8.345,)], "x double")
    assert_rows_equal(
        df.select(round_half_even("x", 2)), [(0.12,), (0.38,), (1.01,), (8.35,)]
    )


def test_stable_hash_matches_md5_prefix(spark):
    assert spark.range(1).select(stable_hash(0, F.lit("c1"))).first()[0] == 950722679


def test_binary_search_matches_linear_count(spark):
    arrays = [[], [3.0], [1.0, 3.0, 3.0, 4.0], [0.0, 1.0, 2.0, 2.0, 5.0, 6.0, 6.0]]
    count_exprs = [
        count_at_most(array_literal(bounds, "double"), "id", len(bounds))
        for bounds in arrays
    ]
    assert_rows_equal(
        spark.range(-1, 8).select("id", *count_exprs),
        [
            (x, *[sum(bound <= x for bound in bounds) for bounds in arrays])
            for x in range(-1, 8)
        ],
    )
