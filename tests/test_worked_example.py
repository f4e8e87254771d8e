"""Tests for marts, labels, features and reports against hand-calculated values for a few customers."""

import math

import pytest

from offerloom.operators import metrics, profiling
from offerloom.operators.behaviour import add_behaviour_features, ledger_from_mart
from offerloom.plans import exploration, ingestion, marts, recommendations
from offerloom.plans.campaign import Campaign
from tests import campaigns
from tests.campaigns import bought, completed, received, viewed
from tests.support import assert_rows_equal, table


def test_engagement_mart(spark, worked_example):
    mart_df = marts.transaction_engagement(spark, worked_example)
    time_cols = ["offer_completed_time", "offer_received_time", "offer_viewed_time"]
    assert_rows_equal(
        mart_df.select(
            "customer_id",
            "transaction_time",
            "transaction_amount",
            "offer_id",
            *time_cols
        ),
        [
            ("c1", 12, 12.0, "bogo5", 12, 0, 6),
            ("c1", 60, 3.0, "no-offer", -1, -1, -1),
            ("c2", 24, 20.0, "bogo5", 24, 0, -1),
            ("c2", 24, 20.0, "disc10", 24, 0, 6),
            ("c3", 100, 6.0, "no-offer", -1, -1, -1),
            ("c3", 180, 5.0, "disc10", 180, 168, -1),
            ("c4", 174, 8.0, "bogo5", 174, 168, 170),
            ("c4", 174, 8.0, "bogo5", 174, 168, 174),
            ("c5", 30, 9.0, "bogo5", 30, -1, 18),
        ],
    )
    distinct_counts = mart_df.select("transaction_id", "record_id").toPandas().nunique()
    assert (distinct_counts.transaction_id, distinct_counts.record_id) == (7, 8)


def test_funnel_mart(spark, worked_example):
    assert_rows_equal(
        marts.offer_funnel(spark, worked_example).drop(
            "reward", "difficulty", "offer_type"
        ),
        [
            (["email", "mobile"], 156, "bogo5", 5 / 3, 4 / 3, 1.0, 12.25),
            (["mobile", "social"], 216, "disc10", 2 / 3, 1.0, 1.0, 15.0),
            (["social"], 48, "news", 1.0, 0.0, 0.0, 0.0),
            ([], 96, "unsent", None, None, None, None),
        ],
    )


def test_receipt_labels(spark, worked_example):
    assert_rows_equal(
        marts.label_receipts(spark, worked_example),
        [
            ("c1", "bogo5", 0, 1, 12),
            ("c2", "bogo5", 0, 1, 24),
            ("c2", "disc10", 0, 1, 24),
            ("c3", "disc10", 0, 0, -1),
            ("c3", "disc10", 168, 1, 180),
            ("c4", "bogo5", 168, 1, 174),
            ("c6", "news", 336, 0, -1),
        ],
    )


@pytest.mark.parametrize(
    "from_mart", [False, True], ids=["from the log", "from the stored mart"]
)
def test_behaviour_features(spark, worked_example, from_mart):
    campaign = Campaign(spark, worked_example)
    ledger = campaign.ledger
    if from_mart:
        mart_df = marts.transaction_engagement(spark, worked_example)
        ledger = ledger_from_mart(mart_df, campaign.events, campaign.offers)
    features_df = add_behaviour_features(campaign.customers, ledger).select(
        "customer_id",
        "transaction_amount",
        "transaction_cnt",
        "num_offer_completed",
        "num_transactions_oc_direct",
        "offer_completion_rate",
        "total_reward_amount",
        "median_offer_duration",
        "avg_offer_completion_time",
        "avg_hrs_bw_transactions",
        "avg_offer_received_freq",
    )
    assert_rows_equal(
        features_df,
        [
            ("c1", 15.0, 2, 1, 1, 1.0, 5.0, 156.0, 12.0, 48.0, 0.0),
            ("c2", 40.0, 1, 2, 1, 1.0, 8.0, 186.0, 24.0, 0.0, 0.0),
            ("c3", 11.0, 2, 1, 0, 0.5, 3.0, 216.0, 12.0, 80.0, 168.0),
            ("c4", 16.0, 1, 2, 1, 2.0, 10.0, 156.0, 6.0, 0.0, 168.0),
            ("c5", 9.0, 1, 1, 1, 0.0, 5.0, 156.0, 31.0, 0.0, 0.0),
            ("c6", 0.0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 336.0),
            ("c7", 0.0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_cutoff_excludes_later_events(spark, worked_example):
    campaign = Campaign(spark, worked_example, before_hour=60)
    spend_df = campaign.behaviour("transaction_amount").where("transaction_amount > 0")
    assert_rows_equal(
        spend_df.select("customer_id", "transaction_amount"),
        [("c1", 12.0), ("c2", 40.0), ("c5", 9.0)],
    )


def test_attribution_audit(spark, worked_example):
    assert_rows_equal(
        marts.attribution_audit(spark, worked_example),
        [
            ("bogo5", 4, 0, 1, 0, 0, 3, 0.75),
            ("disc10", 2, 0, 0, 0, 1, 1, 0.5),
            ("news", 0, 0, 0, 0, 0, 0, None),
            ("unsent", 0, 0, 0, 0, 0, 0, None),
        ],
    )


def test_receipt_journeys(spark, worked_example):
    assert_rows_equal(
        marts.receipt_journeys(spark, worked_example),
        [
            ("c1", "bogo5", 0, 156, 6, 12, 2, 15.0),
            ("c2", "bogo5", 0, 156, 30, 24, 1, 20.0),
            ("c2", "disc10", 0, 216, 6, 24, 1, 20.0),
            ("c3", "disc10", 0, 167, 6, -1, 1, 6.0),
            ("c3", "disc10", 168, 384, -1, 180, 1, 5.0),
            ("c4", "bogo5", 168, 324, 170, 174, 1, 8.0),
            ("c6", "news", 336, 384, 340, -1, 0, 0.0),
        ],
    )


def test_engagement_counts_each_transaction_once(spark, worked_example):
    assert_rows_equal(
        marts.engagement_count_once(spark, worked_example),
        [
            ("c1", 12, 12.0, 1, 1, 6, 5, 5),
            ("c1", 60, 3.0, 0, 0, -1, 0, 0),
            ("c2", 24, 20.0, 2, 1, 6, 8, 10),
            ("c3", 100, 6.0, 0, 0, -1, 0, 0),
            ("c3", 180, 5.0, 1, 0, -1, 3, 10),
            ("c4", 174, 8.0, 1, 1, 170, 5, 5),
            ("c5", 30, 9.0, 1, 1, 18, 5, 5),
        ],
    )


def test_offer_ranks(spark, worked_example):
    assert_rows_equal(
        marts.rank_offers(spark, worked_example),
        [
            ("bogo5", "bogo-5-5-156", 20 / 9, 5 / 156, 20 / 9 * 151 / 156, 1, True),
            (
                "disc10",
                "discount-3-10-216",
                2 / 3,
                10 / 216,
                2 / 3 * 206 / 216,
                2,
                True,
            ),
            ("unsent", "bogo-12-12-96", None, 0.125, None, None, False),
        ],
    )


def test_channel_funnel(spark, worked_example):
    assert_rows_equal(
        marts.channel_funnel(spark, worked_example),
        [
            ("email", 3, 5, 4, 5 / 3, 4 / 3),
            ("mobile", 6, 7, 7, 7 / 6, 7 / 6),
            ("social", 4, 3, 3, 0.75, 1.0),
        ],
    )


def test_campaign_kpis_and_segment_response(spark, worked_example):
    kpis_df = exploration.campaign_kpis(spark, worked_example)
    assert_rows_equal(kpis_df, [(7, 5, 5, 5, 7, 5, 5 / 7, 1.0, 5 / 7)])
    by_gender_df = exploration.segment_response(spark, worked_example).where(
        "dimension = 'gender'"
    )
    assert_rows_equal(by_gender_df, [("gender", "F", 7, 8 / 7, 7 / 6, 13.0)])


def test_spend_t_test(spark, worked_example):
    # The samples (12, 20, 5, 8, 9) and (3, 6) have squared standard errors of 6.54 and 2.25.
    t_stat = 6.3 / math.sqrt(8.79)
    dof = 8.79**2 / (6.54**2 / 4 + 2.25**2)
    result_df = exploration.spend_t_test(spark, worked_example)
    assert_rows_equal(result_df, [(5, 2, 10.8, 4.5, 32.7, 4.5, t_stat, dof)])


def test_offer_roi(spark, tmp_path):
    events = [
        # Offer windows cover hours 100-256 (with a nested window) and 390-399 (the end of the data).
        received("a", "bogo5", 100),
        received("a", "news", 200),
        received("a", "bogo5", 390),
        bought("a", "30", 256),
        completed("a", "bogo5", 256),
        viewed("a", "bogo5", 395),
        completed("a", "bogo5", 399),
        # The remaining 233 hours have no active offer, giving a baseline spend of 0.10 per hour.
        bought("a", "20", 99),
        bought("a", "3.30", 257),
        # Customer "b" always has an active offer, so has no baseline.
        received("b", "disc10", 0),
        received("b", "disc10", 200),
        bought("b", "50", 10),
    ]
    data_dir = campaigns.write(
        tmp_path, {"offers": campaigns.OFFERS, "campaign_events": events}
    )
    assert_rows_equal(
        marts.offer_roi(spark, data_dir),
        [
            ("bogo5", 2, 0, 30.0, 16.7, 10, 5, 0.33),
            ("news", 1, 0, 0.0, 4.9, 0, 0, None),
            ("disc10", 0, 2, 0.0, 0.0, 0, 0, None),
            ("unsent", 0, 0, 0.0, 0.0, 0, 0, None),
        ],
    )


def test_majority_baseline(spark):
    labels = {"mostly": ("110", "1110"), "tied": ("10", "100"), "untested": ("1", "")}
    rows = [
        (key, split, int(label))
        for key, train_test_labels in labels.items()
        for split, split_labels in zip(("train", "test"), train_test_labels)
        for label in split_labels
    ]
    assert_rows_equal(
        metrics.majority_baseline(
            table(spark, rows, "k string, split string, y int"), "k", "y"
        ),
        [
            ("mostly", 1, 0.75, 1.0, 0.8571, 0.5, 0.75),
            ("tied", 0, 0.0, 0.0, 0.0, 0.5, 0.6667),
        ],
    )


def test_kernel_and_pairwise_density(spark):
    values_df = table(
        spark, [("f", 0.0), ("f", 2.0), ("flat", 1.0)], "feature string, value double"
    )
    bandwidth = math.sqrt(2) * 2**-0.2
    midpoint_density = math.exp(-0.5 / bandwidth**2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    assert_rows_equal(
        profiling.kernel_density(values_df).where("x = 1"),
        [("f", 1.0, bandwidth, midpoint_density)],
    )

    pairs_df = table(spark, [(0, 10), (4, 10), (5, 0), (10, 4)], "a int, b int")
    bin_counts_df = profiling.pairwise_density(pairs_df, ["a", "b"], bins=2)
    assert_rows_equal(bin_counts_df, [("a", "b", 0, 1, 2), ("a", "b", 1, 0, 2)])


def test_tuned_thresholds_change_offer_assignments(spark, tmp_path):
    # F1 peaks at a threshold of 0.25 for "low" and 0.875 for "high".
    predictions = [
        ("a", "low", 1, 0, 0.75),
        ("b", "low", 0, 0, 0.875),
        ("a", "high", 0, 1, 0.625),
        ("b", "high", 0, 1, 0.75),
        ("c", "high", 1, 1, 0.875),
    ]
    tables = {
        "prediction_log": predictions,
        "model_specs": [("low", 1, []), ("high", 2, [])],
    }
    assert_rows_equal(
        recommendations.tuned_threshold_offers(
            spark, campaigns.write(tmp_path, tables)
        ),
        [
            ("a", "high", "low", 0.25, True),
            ("b", "high", None, None, True),
            ("c", "high", "high", 0.875, False),
        ],
    )


def test_expand_offers_can_one_hot_encode_all_offer_types(spark, messy_data):
    offers_df = ingestion.expand_offers(spark, messy_data, every_type=True)
    assert offers_df.columns[-1] == "type_Loyalty/x=1"
    assert [row.offer_type for row in offers_df.collect() if row[-1]] == ["Loyalty/x=1"]
