"""Tests that partitioning uses the total event count, including newly delivered events."""

import json

from offerloom.plans import campaign, next_send
from tests import campaigns


def test_partition_sizing_includes_delivered_events(
    spark, small_forests, tmp_path, monkeypatch
):
    tables = campaigns.make_messy_campaign()
    event_counts = []
    original_fn = campaign.tiered_activity
    # The delivered transactions are synthetic test data.
    line = json.dumps(
        {"person": "c1", "event": "transaction", "time": 3, "value": {"amount": 2}}
    )
    tables["feed_lines"] = [
        (line_no, "events", "events.json", line) for line_no in range(700)
    ]
    tables["model_specs"] = tables["model_specs"][:1]

    def tiered_activity_spy(events, offers, n_events=0):
        event_counts.append(n_events)
        return original_fn(events, offers, n_events)

    monkeypatch.setattr(campaign, "tiered_activity", tiered_activity_spy)
    next_send.score_next_delivery(spark, campaigns.write(tmp_path, tables))
    assert event_counts == [
        len(tables["campaign_events"]) + n_delivered for n_delivered in (0, 700)
    ]
