"""Tests that partition sizes for model fitting stay bounded as the input grows."""

import pytest
from pyspark.sql import functions as F

from offerloom.ml.learners import FIT_PARTITIONS_SETTING, repartition_and_sort_for_fit
from tests.support import settings


def _get_partition_sizes(spark, n_rows: int) -> list[int]:
    sorted_df = repartition_and_sort_for_fit(spark.range(n_rows), ["id"])
    return [
        row[1] for row in sorted_df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("n_rows, n_tasks", [(1_000, 4), (1_200_000, 12)])
def test_partition_count_scales_with_row_count(spark, n_rows, n_tasks):
    sizes = _get_partition_sizes(spark, n_rows)
    assert len(sizes) == n_tasks and sum(sizes) == n_rows and max(sizes) <= 125_000


def test_configured_partition_count_overrides_automatic_sizing(spark):
    with settings(spark, {FIT_PARTITIONS_SETTING: "3"}):
        assert len(_get_partition_sizes(spark, 600_000)) == 3


def test_sort_matches_array_ordering_without_building_arrays(spark):
    df = spark.range(300).selectExpr(
        "array(NULL, -1.5D, 0D, 2D, double('NaN'))[id % 5] AS a",
        "hash(id) % 9 AS b",
        "id % 2 AS y",
    )
    sorted_df = repartition_and_sort_for_fit(df, ["a", "b"], "y")
    expected_df = df.repartition(4, "a", "b").sortWithinPartitions(
        F.array("a", "b", "y")
    )
    assert str(sorted_df.collect()) == str(expected_df.collect())
    assert (
        "array("
        not in sorted_df._jdf.queryExecution().optimizedPlan().order().toString()
    )
