"""Numeric helpers that keep arithmetic consistent across marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as the built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 when the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_half_even(value: ColumnOrName, places: int) -> Column:
    """Round half to even at ``places`` decimals, scaling in double precision.

    This matches NumPy. Spark's ``round`` differs at 0.125 and ``bround`` at 1.015.
    """
    scale = float(10**places)
    return F.rint(as_column(value) * scale) / scale


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, so sums are exact and independent of row order."""
    return F.rint(as_column(amount).try_cast("double") * 100).try_cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents back to an amount."""
    return as_column(cents) / 100.0


def zero_below(value: ColumnOrName, threshold: float) -> Column:
    """Replace values below ``threshold`` with 0 to suppress floating-point noise."""
    value = as_column(value)
    return F.when(value < threshold, 0.0).otherwise(value)


def log_or_zero(value: ColumnOrName) -> Column:
    """Return the natural logarithm, with 0 mapped to 0."""
    value = as_column(value)
    return F.when(value == 0, 0.0).otherwise(F.log(value))


def equal_width_bin(
    value: ColumnOrName, low: Column, high: Column, bins: int | Column
) -> Column:
    """Return the zero-based bin index of ``value``. The last bin includes ``high``."""
    bin_index = F.floor(bins * (as_column(value) - low) / (high - low))
    return (
        F.when(high == low, 0)
        .otherwise(F.least(bin_index, F.lit(bins - 1)))
        .cast("int")
    )


def count_at_most(sorted_array: Column, value: ColumnOrName, max_size: int) -> Column:
    """Count the elements of an ascending array that are ``<= value``, using binary search."""
    value = as_column(value)
    steps = [2**power for power in reversed(range(max(max_size, 1).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
