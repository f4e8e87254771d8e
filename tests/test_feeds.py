"""Tests for parsing JSON Lines feeds and quarantining invalid records."""

from offerloom.plans import ingestion, live, marts
from offerloom.sources import feeds
from offerloom.sources.tables import InputTables
from tests.support import assert_rows_equal, table, write_table

# All records in this file, including the deliberately malformed ones, are synthetic test data.
EVENT_JSON = '{"person": "p", "event": "transaction", "time": 3, "value": {"z": 4.5, "a": "note"}}'
OFFER_JSON = '{"id":"o","offer_type":"bogo","difficulty":4,"reward":4,"duration":6,"channels":[]}'


def test_profile_lines_get_expected_status_and_reason(spark):
    not_an_object = "not one JSON object"
    schema_mismatch = "does not fit the schema"
    reasons = {
        '{"id": "a"}': None,
        ' {"extra": [1, {}], "income": 5, "id": 17}\t': None,
        '{"\\u0069d": "a", "gender": null}': None,
        '{"id": null, "age": 30}': "missing id",
        '{"id": "a", "age": 30.0}': schema_mismatch,
        '{"id": "a", "age": "30"}': schema_mismatch,
        '{"id": "a", "age": [30]}': schema_mismatch,
        '{"id": "a", "age": 99999999999}': schema_mismatch,
        '{"id": "a", "income": "NaN"}': schema_mismatch,
        '{"id": ["a"]}': schema_mismatch,
        '{"id": "a", "gender": {"is": "F"}}': schema_mismatch,
        '{"id": "[a]", "gender": "{F}"}': None,
        "{'id': 'a'}": schema_mismatch,
        '{"id": "a"} {"id": "b"}': not_an_object,
        '{"id": "a"},{"id": "b"}': not_an_object,
        '{"id": "a"}]': not_an_object,
        '[{"id": "a"}]': not_an_object,
        '{"id": "a': not_an_object,
        "null": not_an_object,
        "\t": not_an_object,
    }
    blanks = [None, "", "   "]
    lines_df = table(
        spark,
        [("profiles", x) for x in [*reasons, *blanks]],
        "feed string, line string",
    )
    assert_rows_equal(
        feeds.parse_feed(lines_df, feeds.PROFILES).select("line", "status", "reason"),
        [
            (line, "quarantined" if reason else "accepted", reason)
            for line, reason in reasons.items()
        ]
        + [(line, "blank", None) for line in blanks],
    )


def test_ingest_counts_every_line_and_is_idempotent(spark, tmp_path):
    feed_rows = [
        ("events", "a b/c=1%.json", EVENT_JSON),
        ("events", "a b/c=1%.json", EVENT_JSON),
        ("events", "a b/c=1%.json", EVENT_JSON.replace(", ", ",\r\n")),
        ("events", "007", EVENT_JSON[:30]),
        ("events", "007", None),
        ("events", "", '{"person": "p", "event": "transaction", "time": 3}'),
        ("offers", "007", OFFER_JSON),
        ("coupons", "c.json", OFFER_JSON),
        ("coupons", "c.json", "  "),
    ]
    write_table(tmp_path, "feed_lines", [(n, *row) for n, row in enumerate(feed_rows)])
    output_dir = str(tmp_path / "out")
    ingestion.ingest_json_feeds(spark, str(tmp_path), output_dir)
    assert_rows_equal(
        ingestion.ingest_json_feeds(spark, str(tmp_path), output_dir),
        [
            ("events", "a b/c=1%.json", 3, 3, 0, 0),
            ("events", "007", 2, 0, 1, 1),
            ("events", "", 1, 0, 1, 0),
            ("offers", "007", 1, 1, 0, 0),
            ("coupons", "c.json", 2, 0, 1, 1),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/quarantined_lines"),
        [
            (*feed_rows[3], "not one JSON object"),
            (*feed_rows[5], "missing value"),
            (*feed_rows[7], "unknown feed"),
        ],
    )
    ingested_tables = InputTables(spark, f"{output_dir}/tables")
    assert_rows_equal(ingested_tables.read("offers"), [("o", "bogo", 4, 4, 6.0, [])])
    assert_rows_equal(ingested_tables.read("profiles"), [])
    assert_rows_equal(
        ingestion.deduplicate_events(spark, ingested_tables.folder),
        [("p", "transaction", 3, "4.5", 3, None, None)],
    )


def test_payload_is_first_json_field_in_source_order(spark, tmp_path):
    cases = [
        ("transaction", '{"z": "1e3", "a": 2}', None, 1000.0),
        ("transaction", '{"amount": -3.25}', None, -3.25),
        ("transaction", '{"amount": "NaN"}', None, None),
        ("transaction", '{"amount": " 7"}', None, None),
        ("transaction", "{}", None, None),
        ("offer viewed", '{"promo": 12, "note": "x"}', "12", None),
        ("Offer Viewed", '{"promo": "o"}', None, None),
    ]
    feed_rows = [
        (
            n,
            "events",
            "f",
            f'{{"value": {value}, "time": {n}, "event": "{event_type}", "person": "p"}}',
        )
        for n, (event_type, value, _, _) in enumerate(cases)
    ]
    write_table(tmp_path, "feed_lines", feed_rows)
    assert_rows_equal(
        ingestion.read_event_lines(spark, str(tmp_path)),
        [
            ("p", event_type, n, offer_id, amount)
            for n, (event_type, _, offer_id, amount) in enumerate(cases)
        ],
    )


def _make_event_json(
    event_type: str, value: str, hour: int, person: str = '"p"'
) -> str:
    return f'{{"person": {person}, "event": "{event_type}", "time": {hour}, "value": {value}}}'


def test_amount_literals_are_preserved_from_feed_to_mart(spark, tmp_path):
    note = '"' + '\\"7 ' * 20_000 + '"'
    amounts = ["12345678.50", "1e3", "4.500", '"0.10"']
    lines = [
        _make_event_json("transaction", f'{{"amount": {x}, "note": {note}}}', 1)
        for x in amounts
    ]
    feed_rows = [("events", "f", line) for line in lines] + [
        ("offers", "f", OFFER_JSON)
    ]
    write_table(tmp_path, "feed_lines", [(n, *row) for n, row in enumerate(feed_rows)])
    ingestion.ingest_json_feeds(spark, str(tmp_path), str(tmp_path / "out"))
    (tmp_path / "campaign_events.json").write_text("\n".join(lines))
    (tmp_path / "offers.json").write_text(OFFER_JSON)
    for data_dir in (tmp_path / "out" / "tables", tmp_path):
        mart_df = marts.transaction_engagement(spark, str(data_dir))
        assert_rows_equal(mart_df.select("transaction_amount"), [(12345678.5,), (0.1,)])


def test_ingest_quarantines_arrays_and_objects_in_string_fields(spark, tmp_path):
    feed_rows = [
        (
            "events",
            "bad",
            _make_event_json("offer viewed", '{"offer_id": {"a": 1}}', 1),
        ),
        (
            "events",
            "bad",
            _make_event_json("transaction", '{"amount": 1, "note": [1]}', 1),
        ),
        (
            "events",
            "good",
            _make_event_json("offer viewed", '{"offer_id": "{a}", "note": null}', 1),
        ),
        ("offers", "bad", OFFER_JSON.replace("[]", '[["web"], {"a": 1}]')),
        ("offers", "good", OFFER_JSON.replace("[]", '["[web]", 2.50, null]')),
    ]
    write_table(tmp_path, "feed_lines", [(n, *row) for n, row in enumerate(feed_rows)])
    counts_df = ingestion.ingest_json_feeds(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(
        counts_df.select("feed", "file_name", "n_accepted", "n_quarantined"),
        [("events", "bad", 0, 2), ("offers", "bad", 0, 1)]
        + [("events", "good", 1, 0), ("offers", "good", 1, 0)],
    )
    offers_df = InputTables(spark, f"{tmp_path}/out/tables").read("offers")
    assert offers_df.first().channels == ["[web]", "2.50", None]


def test_batch_and_streaming_parse_edge_cases_identically(spark, tmp_path):
    lines = [
        "\ufeff"
        + _make_event_json("offer viewed", '{"promo": "first in its file"}', 0),
        _make_event_json("offer viewed", '{"promo": 1.50}', 1),
        _make_event_json("offer viewed", '{"promo": 12e3}', 2, person="-0.10"),
        _make_event_json("offer viewed", '{"promo": [1]}', 3, person='["p"]'),
        "\ufeff" + _make_event_json("offer viewed", '{"promo": "later"}', 4),
    ]
    write_table(
        tmp_path,
        "feed_lines",
        [(n, "events", "f", line) for n, line in enumerate(lines)],
    )
    for job in (ingestion.read_event_lines, live.stream_event_ingest):
        assert_rows_equal(
            job(spark, str(tmp_path)).select("time", "customer_id", "offer_id"),
            [(1, "p", "1.50"), (2, "-0.10", "12e3"), (3, '["p"]', "[1]")],
        )
