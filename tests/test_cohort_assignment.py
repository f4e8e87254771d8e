"""Tests for vectorized assignment of rows to their nearest cohort."""

from offerloom.ml.cohorts import Cohorts
from tests.support import assert_rows_equal


def test_assignment_is_vectorized_and_breaks_ties_by_lowest_index(spark):
    centroids = [[4.0, 0.0], [0.0, 0.0]]
    points_df = spark.range(5, numPartitions=1).selectExpr("id AS x", "0 AS y")
    assigned_df = (
        Cohorts(["x", "y"], centroids, centroids, [1, 1]).assign(points_df).drop("y")
    )
    assert_rows_equal(
        assigned_df, [(0, 1, 0.0), (1, 1, 1.0), (2, 0, 2.0), (3, 0, 1.0), (4, 0, 0.0)]
    )
    assert (
        "ArrowEvalPython" in assigned_df._jdf.queryExecution().executedPlan().toString()
    )
