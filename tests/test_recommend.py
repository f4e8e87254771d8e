"""Tests for recommending one offer per customer."""

import pytest
from offerloom.plans import recommendations
from offerloom.sources.schemas import MODEL_SPECS_SCHEMA, PREDICTION_LOG_SCHEMA
from offerloom.sources.storage import create_local_df
from tests.support import assert_rows_equal, write_table


def test_top_prospects_limits_to_100_and_breaks_ties_by_customer_id(spark, tmp_path):
    top_ids = [f"z{n:02d}" for n in range(98)]
    tied_ids = ["é", "a", "B", "b"]
    predictions = [(customer_id, "k", None, 1, 0.75) for customer_id in tied_ids] + [
        ("y", "k", 1, 0, 0.99)
    ]
    predictions += [
        (customer_id, "k", 0, 1, score)
        for customer_id in top_ids
        for score in (0.625, 0.875)
    ]
    write_table(tmp_path, "prediction_log", predictions)
    expected = [(customer_id, 0.875) for customer_id in top_ids] + [
        ("B", 0.75),
        ("a", 0.75),
    ]
    assert_rows_equal(
        recommendations.top_prospects(spark, str(tmp_path)),
        [("k", rank, *row) for rank, row in enumerate(expected, 1)],
    )
