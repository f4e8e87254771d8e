"""Tests that small fits run concurrently and fits that saturate the cluster run sequentially."""

import threading

import pytest
from pyspark.ml import Estimator

from offerloom.ml.learners import Learner
from offerloom.session import run_concurrently


class _ConcurrencyProbeEstimator(Estimator):
    """Stub estimator whose fit returns whether two fits reached the barrier before the timeout."""

    def __init__(self, seconds: int):
        super().__init__()
        self.barrier = threading.Barrier(2, timeout=seconds)

    def _fit(self, dataset) -> bool:
        try:
            self.barrier.wait()
        except threading.BrokenBarrierError:
            return False
        return True


class _FailingEstimator(Estimator):
    def _fit(self, dataset):
        raise InterruptedError


def _make_rows_per_core(spark, rows_per_core: int):
    return spark.range(rows_per_core * spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize(
    "per_core, seconds, together", [(100, 120, True), (400_000, 5, False)]
)
def test_only_small_fits_run_concurrently(spark, per_core, seconds, together):
    learner = Learner(_ConcurrencyProbeEstimator(seconds), ["id"], "id")
    fits = run_concurrently(
        spark, learner.fit_in_order, [_make_rows_per_core(spark, per_core)] * 2
    )
    assert [fitted.model for fitted in fits] == [together] * 2


def test_failed_fit_does_not_block_next_fit(spark):
    for _ in range(2):
        with pytest.raises(InterruptedError):
            Learner(_FailingEstimator(), ["id"], "id").fit_in_order(
                _make_rows_per_core(spark, 400_000)
            )
