"""Tests for quantiles, ranks, correlations and curves against brute-force implementations."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from offerloom.operators import metrics
from offerloom.operators.quantiles import evenly_spaced_probabilities, exact_quantiles
from offerloom.operators.running_totals import mean_ranks
from offerloom.plans import exploration
from tests.support import assert_rows_equal, run_sql, table


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(1)
    n = 3001
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=n),
            "crowded": np.append(1e6 + rng.random(n - 2) * 1e-6, [-1e300, 1e300]),
            "tiny": 10.0 ** rng.uniform(-30, -5, n),
            "tied": rng.choice([0.0, 0.0, 1.0, 7.5], n),
            "gaps": np.where(rng.random(n) < 0.5, np.nan, rng.exponential(size=n)),
        }
    )
    actual = exact_quantiles(
        spark.createDataFrame(pdf), dict.fromkeys(pdf, evenly_spaced_probabilities(7))
    )
    for column in pdf:
        expected = np.nanquantile(pdf[column], np.arange(8) / 7)
        np.testing.assert_allclose(actual[column], expected, rtol=1e-13, err_msg=column)


def test_exact_quantiles_handle_missing_single_and_infinite_values(spark):
    rows = [
        (None, 4, float("inf")),
        (float("nan"), None, 1.0),
        (None, None, float("-inf")),
    ]
    df = table(spark, rows, "none double, one int, endless double")
    assert exact_quantiles(
        df, dict.fromkeys(df.columns, evenly_spaced_probabilities(2))
    ) == {
        "none": [None] * 3,
        "one": [4.0] * 3,
        "endless": [float("-inf"), 1.0, float("inf")],
    }


def test_quantile_at_integer_index_is_not_interpolated(spark):
    assert exact_quantiles(spark.range(91), {"id": [Fraction(7, 10)]}) == {"id": [63.0]}


def test_mean_ranks_across_slices(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"g": rng.choice(["a", "a", "b"], 900), "x": rng.normal(size=900)}
    )
    pdf.loc[:300, "x"] = pdf.x.round(1) + 0.0
    counts = pdf.groupby(["g", "x"]).x.transform("size")
    expected = pdf.assign(n=counts, rank=pdf.groupby("g").x.rank()).drop_duplicates()
    assert_rows_equal(
        mean_ranks(spark.createDataFrame(pdf), ["g"], "x"), expected.values.tolist()
    )


def test_approximate_reach_is_within_tolerance(spark, either_data):
    events = run_sql(either_data, "valid_events").to_pandas().dropna(subset="offer_id")
    weekly_events = pd.concat(
        [events.assign(week=events.time // 168), events.assign(week=-1)]
    )
    exact_counts = weekly_events.groupby(["offer_id", "event", "week"]).customer_id.agg(
        ["size", "nunique"]
    )
    actual = exploration.approx_offer_reach(spark, either_data).collect()
    assert len(actual) == len(exact_counts)
    for *key, n_events, n_customers in actual:
        expected_n_events, expected_n_customers = exact_counts.loc[tuple(key)]
        assert n_events == expected_n_events
        assert abs(n_customers - expected_n_customers) <= max(
            3, 0.05 * expected_n_customers
        )
