"""Tests that the mart, labels, features and full pipeline apply the same expiry tolerance."""

from collections import Counter, defaultdict

import pytest

from offerloom.operators.attribution import NO_TIME, RECEIPT_KEY
from offerloom.plans import features, marts
from offerloom.plans.campaign import Campaign
from tests import campaigns
from tests.campaigns import bought, completed, received, viewed
from tests.support import assert_rows_equal, run_sql

LABEL_COLUMNS = [*RECEIPT_KEY, "offer_completed", "offer_completed_time"]


@pytest.fixture(scope="module")
def late_campaign(tmp_path_factory) -> str:
    """Write a campaign where three synthetic customers complete a 156-hour offer around expiry."""
    completion_hours = {"c1": [156], "c2": [157], "c3": [100, 170]}
    events = [received("c1", "withdrawn", 0), completed("c1", "withdrawn", 156)]
    for customer_id, hours in completion_hours.items():
        events += [received(customer_id, "bogo5", 0), viewed(customer_id, "bogo5", 1)]
        for hour in hours:
            events += [
                bought(customer_id, "9", hour),
                completed(customer_id, "bogo5", hour),
            ]
    tables = {**campaigns.make_example_campaign(), "campaign_events": events}
    return campaigns.write(tmp_path_factory.mktemp("late"), tables)


def expected_labels_with_expiry(data_dir: str, tolerance: int) -> list[tuple]:
    """Build expected labels by removing late completions from SQL labels that ignore expiry."""
    offers = run_sql(data_dir, "expand_offers").to_pylist()
    max_hours = {offer["offer_id"]: offer["duration"] + tolerance for offer in offers}
    on_time_hours = defaultdict(list)
    for row in run_sql(data_dir, "label_receipts").to_pylist():
        customer_id, offer_id, received_at, is_completed, hour = (
            row[name] for name in LABEL_COLUMNS
        )
        on_time_hours[customer_id, offer_id, received_at] += [hour] * (
            is_completed and hour - received_at <= max_hours.get(offer_id, hour)
        )
    return [
        (*key, int(hour >= 0), hour)
        for key, hours in on_time_hours.items()
        for hour in hours or [-1]
    ]


def test_expiry_is_inclusive_and_unknown_offers_never_expire(spark, late_campaign):
    expected = [("c1", "bogo5", 0, 1, 156), ("c1", "withdrawn", 0, 1, 156)]
    expected += [("c2", "bogo5", 0, 0, -1), ("c3", "bogo5", 0, 1, 100)]
    assert_rows_equal(marts.label_receipts(spark, late_campaign, 0), expected)
    assert_rows_equal(
        features.training_set(spark, late_campaign, None, 0).select(LABEL_COLUMNS),
        expected,
    )


@pytest.mark.parametrize("tolerance", [0, 2])
def test_labels_and_sensitivity_report_match_reference(spark, messy_data, tolerance):
    expected = expected_labels_with_expiry(messy_data, tolerance)
    assert set(expected) != set(expected_labels_with_expiry(messy_data, 10**6))
    assert_rows_equal(marts.label_receipts(spark, messy_data, tolerance), expected)

    positive_counts = Counter(
        offer_id for _, offer_id, _ in {row[:3] for row in expected if row[3]}
    )
    report = marts.expiry_sensitivity(spark, messy_data, str(tolerance)).collect()
    assert report and all(
        row.n_in_time == positive_counts[row.offer_id] for row in report
    )


def test_tolerance_adds_no_shuffle_to_labeling(spark, messy_data):
    def count_shuffles(tolerance: int | None) -> int:
        query_execution = marts.label_receipts(
            spark, messy_data, tolerance
        )._jdf.queryExecution()
        return (
            query_execution.executedPlan().toString().count("Exchange hashpartitioning")
        )

    assert count_shuffles(0) == count_shuffles(None) > 0


def test_event_log_features_match_mart_features(spark, messy_data):
    mart_features = features.customer_features(
        spark, messy_data, expiry_tolerance=0
    ).collect()
    assert_rows_equal(
        Campaign(spark, messy_data, expiry_tolerance=0).features(), mart_features
    )


def test_late_completion_time_treats_receipt_as_missing(spark, late_campaign):
    def get_avg_completion_time(tolerance: int) -> float:
        campaign = Campaign(spark, late_campaign, expiry_tolerance=tolerance)
        timing_df = campaign.behaviour("avg_offer_completion_time")
        return timing_df.filter("customer_id = 'c3'").first().avg_offer_completion_time

    assert get_avg_completion_time(13) == (100 + (170 - NO_TIME)) / 2
    assert get_avg_completion_time(14) == (100 + 170) / 2


def test_rejects_negative_tolerance(spark, late_campaign):
    with pytest.raises(ValueError, match="negative"):
        marts.label_receipts(spark, late_campaign, -1)
