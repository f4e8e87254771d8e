"""Running totals and ranks within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerloom.functions.literals import array_literal
from offerloom.functions.numeric import count_at_most
from offerloom.session import shuffle_partitions
from offerloom.sources.storage import materialize

SLICES_PER_PARTITION = 4
MAX_VALUE_SLICES = 1024


def slice_count(spark: SparkSession) -> int:
    """Return the number of slices per group, proportional to the session's shuffle partitions."""
    return SLICES_PER_PARTITION * shuffle_partitions(spark)


def value_slices(df: DataFrame, column: str) -> Column:
    """Build a slice ID expression that range-partitions ``column`` into similarly sized slices.

    The boundaries are approximate quantiles, which affect load balancing but never results. They
    are embedded as literals so that every task and retry uses the same values. The slice count is
    capped to bound the size of the quantile sketch regardless of cluster size.
    """
    n_slices = min(slice_count(df.sparkSession), MAX_VALUE_SLICES)
    probabilities = [step / n_slices for step in range(1, n_slices)]
    boundaries = sorted(set(df.approxQuantile(column, probabilities, 0.25 / n_slices)))
    return count_at_most(array_literal(boundaries, "double"), column, len(boundaries))


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_id: Column,
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<count>`` and ``total_<count>`` for each of ``count_cols``, per group.

    Rows are ordered by ``slice_id`` and then ``order_by``. Each slice is summed independently and
    offset by the total of the preceding slices, so group-wide windows process only one row per
    slice. Group columns must not be null.
    """
    sliced = df.withColumn("_slice", slice_id)
    keys = [*group_cols, "_slice"]
    by_group = Window.partitionBy(*group_cols)
    offsets = (
        sliced.groupBy(keys)
        .agg(*[F.sum(c).alias(c) for c in count_cols])
        .select(
            *keys,
            *[F.sum(c).over(by_group).alias(f"total_{c}") for c in count_cols],
            *[
                (F.sum(c).over(by_group.orderBy("_slice")) - F.col(c)).alias(
                    f"_before_{c}"
                )
                for c in count_cols
            ],
        )
    )
    by_slice = (
        Window.partitionBy(keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{c}": F.col(f"_before_{c}") + F.sum(c).over(by_slice)
        for c in count_cols
    }
    return (
        sliced.join(offsets, keys)
        .withColumns(running_totals)
        .drop("_slice", *[f"_before_{c}" for c in count_cols])
    )


def mean_ranks(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute each distinct value's count ``n`` and ``rank`` per group, averaging tied ranks."""
    counts = materialize(df.groupBy(*group_cols, column).agg(F.count("*").alias("n")))
    ranked = with_running_totals(
        counts, group_cols, value_slices(counts, column), [column], ["n"]
    )
    return ranked.select(
        *group_cols, column, "n", F.expr("running_n - (n - 1) / 2").alias("rank")
    )
