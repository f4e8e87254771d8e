"""Tests that a receipt backlog is scored in parallel without unnecessary sorts or shuffles."""

import pytest

from offerloom.ml.offer_models import OfferModels
from offerloom.operators.behaviour import add_behaviour_features
from offerloom.operators.offers import OFFER_KEY, collect_durations
from offerloom.plans.campaign import Campaign
from offerloom.sources.storage import materialize
from offerloom.streaming.scoring import build_live_scores
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def campaign(spark, messy_data):
    return Campaign(spark, messy_data)


@pytest.fixture(scope="module")
def encoded(campaign):
    return materialize(campaign.encoded.repartition(4, "customer_id"))


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_aggregation_avoids_object_hash_aggregate(campaign):
    assert "ObjectHashAggregate" not in _get_executed_plan(campaign.encoded)


@pytest.mark.parametrize("unused", [(), range(1000, 1100)])
def test_median_duration_matches_percentile_for_any_catalogue(campaign, unused):
    inputs = campaign.customers, campaign.ledger, ["median_offer_duration"]
    expected = add_behaviour_features(*inputs).collect()
    assert len({row.median_offer_duration for row in expected}) > 2
    durations = sorted({*collect_durations(campaign.offers), *unused})
    assert_rows_equal(add_behaviour_features(*inputs, durations), expected)


def test_labels_for_materialized_features_skip_purchase_tiering(campaign, encoded):
    examples_df = campaign.with_features(encoded).examples
    assert "tier#" not in _get_executed_plan(examples_df)
    assert_rows_equal(examples_df, campaign.examples.collect())


def test_single_offer_receipts_are_scored_across_partitions(
    spark, campaign, encoded, tmp_path
):
    partition_counts = []

    class ConstantScoreModel:
        def score(self, df):
            partition_counts.append(
                df.selectExpr("spark_partition_id()").distinct().count()
            )
            return df.selectExpr("*", "0.5D AS pred_proba", "0 AS y_predict")

    models = {row[OFFER_KEY]: ConstantScoreModel() for row in campaign.offers.collect()}
    offer_models = OfferModels(spark, campaign.specs, models)
    live_scores = build_live_scores(
        campaign.events, encoded, campaign.offers, offer_models, str(tmp_path)
    )
    live_scores.apply_batch(live_scores.stream, 0)
    assert max(partition_counts) > 1
