"""Tests for distribution diagnostics and weekly drift, with NumPy as a reference."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from offerloom.functions.normal import normal_quantile
from offerloom.plans import exploration
from tests import campaigns
from tests.support import table


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    probabilities = [1e-300, 1e-13, 1e-5, 0.074, 0.076, 0.5, 0.7, 0.99, 1 - 1e-13]
    actual = (
        table(spark, zip(probabilities), "p double")
        .select("p", normal_quantile("p"))
        .collect()
    )
    expected = {p: NormalDist().inv_cdf(p) for p in probabilities}
    assert dict(actual) == pytest.approx(expected, rel=1e-14)


def _expected_distribution(name: str, values: np.ndarray, n_bins: int) -> tuple:
    n = len(values)
    low = float(values.min())
    high = float(values.max())
    if low == high:
        return name, n, low, high, [n] + [0] * (n_bins - 1), 0.0, low, None
    plotting_positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    plotting_positions[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    theoretical = list(map(NormalDist().inv_cdf, plotting_positions))
    observed = np.sort(values)
    bin_indices = np.minimum(
        np.floor(n_bins * (values - low) / (high - low)), n_bins - 1
    ).astype(int)
    qq_fit = [
        *np.polyfit(theoretical, observed, 1).tolist(),
        float(np.corrcoef(theoretical, observed)[0, 1]),
    ]
    return (
        name,
        n,
        low,
        high,
        np.bincount(bin_indices, minlength=n_bins).tolist(),
        *qq_fit,
    )


@pytest.mark.parametrize("emptied", ["campaign_events", "profiles", "model_specs"])
def test_feature_drift_is_empty_without_events_profiles_or_model_specs(
    spark, tmp_path, emptied
):
    tables = {
        **campaigns.make_example_campaign(),
        "model_specs": [("k", 1, ["age"])],
        emptied: [],
    }
    assert (
        exploration.feature_drift(spark, campaigns.write(tmp_path, tables)).collect()
        == []
    )
