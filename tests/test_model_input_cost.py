"""Tests that model jobs prepare only the rows and columns needed for training."""

import pytest
from offerloom.operators.examples import CANDIDATE_FEATURES
from offerloom.plans import model_refresh
from offerloom.plans.campaign import Campaign


def _capture_first_call_args(
    monkeypatch, module, function_name: str, job, *job_args
) -> tuple:
    """Run ``job`` until it first calls ``function_name`` and return that call's arguments."""

    def raise_with_args(*call_args):
        raise InterruptedError(call_args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError) as exc_info:
        patch.setattr(module, function_name, raise_with_args)
        job(*job_args)
    return exc_info.value.args[0]


def test_refresh_materializes_only_features_in_model_specs(
    spark, messy_data, monkeypatch
):
    job = model_refresh.refresh_offer_models
    captured_df, _ = _capture_first_call_args(
        monkeypatch, model_refresh, "materialize", job, spark, messy_data
    )
    spec_features = {
        name for spec in Campaign(spark, messy_data).specs for name in spec.features
    }
    assert (
        set(captured_df.columns) & set(CANDIDATE_FEATURES)
        == spec_features
        < set(CANDIDATE_FEATURES)
    )
