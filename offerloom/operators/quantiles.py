"""Exact quantiles for columns that are too large to sort globally or collect.

Values are counted per cell of a fixed-size grid to locate each target rank. Only the cells
containing those ranks are subdivided, until each holds a single distinct value. Each pass shuffles
only per-cell aggregates, and columns such as age or income need just one pass.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.literals import array_literal, double_array
from offerloom.functions.numeric import count_at_most, ratio

# The initial grid is logarithmic, so it covers any value range without a preliminary scan.
CELLS_PER_LOG_UNIT = 4096
# Each later pass splits an unresolved cell into this many equal-width parts.
PARTS_PER_CELL = 1024


class _Cell(NamedTuple):
    first_rank: int
    low: float
    high: float


class _Bracket(NamedTuple):
    """The cells of the two values that bracket a quantile, and the interpolation weight."""

    below: _Cell
    above: _Cell
    share: float

    def value(self) -> float:
        low, high = self.below.low, self.above.low
        return low if low == high else low + self.share * (high - low)


def evenly_spaced_probabilities(parts: int) -> list[Fraction]:
    """Return 0, 1/parts, ..., 1 as fractions, which avoid rounding errors in quantile positions."""
    return [Fraction(step, parts) for step in range(parts + 1)]


def exact_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[Fraction]]
) -> dict[str, list[float | None]]:
    """Compute the requested quantiles of each column, ignoring nulls and NaN.

    Quantile p is linearly interpolated at position p(n-1) of the n sorted values. Quantiles of a
    column with no values are None. ``df`` may be scanned several times.
    """
    quantiles = {name: [None] * len(probs) for name, probs in probabilities.items()}
    pending = dict(probabilities)
    grid = F.expr(f"rint(signum(value) * log1p(abs(value)) * {CELLS_PER_LOG_UNIT})")
    while True:
        unresolved = {}
        for name, brackets in _find_brackets(df, pending, grid).items():
            cells = sorted(
                {cell for below, above, _ in brackets for cell in (below, above)}
            )
            if any(cell.low < cell.high for cell in cells):
                unresolved[name] = cells
            else:
                quantiles[name] = [bracket.value() for bracket in brackets]
        if not unresolved:
            return quantiles
        pending = {name: probabilities[name] for name in unresolved}
        grid = _refine_grid(list(unresolved.values()))


def _refine_grid(target_cells: list[list[_Cell]]) -> Column:
    """Split each column's target cells into equal parts. Each gap between them becomes one cell.

    A cell's minimum and maximum fall in different parts, so every pass makes progress.
    """

    def get_column_edges(edges: list[list[float]]) -> Column:
        return F.get(array_literal(edges, "array<double>"), "column_no")

    lows = get_column_edges([[cell.low for cell in cells] for cells in target_cells])
    highs = get_column_edges([[cell.high for cell in cells] for cells in target_cells])
    cell_index = count_at_most(lows, "value", max(map(len, target_cells))) - 1
    value = F.col("value")
    low = F.get(lows, cell_index)
    high = F.get(highs, cell_index)
    part_index = F.when(
        value <= high, F.rint(ratio(value - low, high - low) * PARTS_PER_CELL)
    )
    return F.struct(cell_index, part_index)


def _find_brackets(
    df: DataFrame, probabilities: Mapping[str, Sequence[Fraction]], grid: Column
) -> dict[str, list[_Bracket]]:
    """Count values per ``grid`` cell and collect only the cells around each target position."""
    names = list(probabilities)
    targets = array_literal(
        [[*map(float, probabilities[name])] for name in names], "array<double>"
    )
    candidate_cells = (
        df.select(F.posexplode(double_array(names)).alias("column_no", "value"))
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("column_no", grid)
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("count(*) AS size"),
        )
        .select(
            "column_no",
            F.expr("sum(size) OVER (PARTITION BY column_no) AS n"),
            F.expr(
                "sum(size) OVER (PARTITION BY column_no ORDER BY low) - size AS first_rank"
            ),
            *("low", "high", "size"),
            F.get(targets, "column_no").alias("wanted"),
        )
        .filter(
            "exists(wanted, p -> p * (n - 1) BETWEEN first_rank - 1 AND first_rank + size)"
        )
        .drop("size", "wanted")
    )
    cells: dict[tuple[str, int], list[_Cell]] = {}
    for column_no, n, *cell in sorted(candidate_cells.collect()):
        cells.setdefault((names[column_no], n), []).append(_Cell(*cell))
    return {
        name: [_bracket(cells[name, n], p * (n - 1)) for p in probabilities[name]]
        for name, n in cells
    }


def _bracket(cells: list[_Cell], position: Fraction) -> _Bracket:
    def find_cell(rank: int) -> _Cell:
        return cells[bisect_right(cells, rank, key=lambda cell: cell.first_rank) - 1]

    below = find_cell(math.floor(position))
    above = find_cell(math.ceil(position))
    return _Bracket(below, above, float(position % 1))
