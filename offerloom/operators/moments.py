"""Single-pass mean, standard deviation, minimum and maximum for multiple columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.literals import double_array


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a list of columns, stored as arrays in column order."""

    mean: np.ndarray
    deviation: np.ndarray
    low: np.ndarray
    high: np.ndarray
    n_rows: int

    @property
    def constant(self) -> np.ndarray:
        """Mask of constant columns. Rounding error may make their standard deviation nonzero."""
        return self.low == self.high

    @property
    def center(self) -> np.ndarray:
        """Offset to subtract when standardizing."""
        return np.where(self.constant, self.low, self.mean)

    @property
    def scale(self) -> np.ndarray:
        """Divisor for standardizing: the population standard deviation, or 1 if constant."""
        return np.where(self.constant, 1.0, self.deviation)


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> dict[str, Moments]:
    """Compute the moments of ``columns`` for each value of ``group_col``, such as each offer key.

    Collects one row per group and column to the driver, so ``group_col`` must have low cardinality.
    """
    summary = (
        df.select(
            group_col, F.posexplode(double_array(columns)).alias("position", "value")
        )
        .groupBy(group_col, "position")
        .agg(
            F.avg("value"),
            F.stddev_pop("value"),
            F.min("value"),
            F.max("value"),
            F.count("*"),
        )
    )
    matrices: dict[str, np.ndarray] = {}
    for key, position, *stats in summary.collect():
        matrix = matrices.setdefault(key, np.empty((len(stats), len(columns))))
        matrix[:, position] = np.array(stats, dtype=float)
    return {
        key: Moments(*matrix[:-1], n_rows=int(matrix[-1, 0]))
        for key, matrix in matrices.items()
    }


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of ``columns`` over all rows, or return None if ``df`` is empty."""
    return compute_grouped_moments(
        df.withColumn("_all", F.lit("")), columns, "_all"
    ).get("")
