"""Shard assignment using weighted rendezvous hashing.

Each shard is scored from a hash of the key and the shard ID, and the record is assigned to the
highest-scoring shard. Scores are independent across shards, so adding a shard or increasing its
weight only moves records into that shard, and removing one only moves that shard's records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.llm.frames import DIGEST_COLUMNS, digest, materialize
from offerloom.operators.joins import broadcast_if_small


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard ID for ``key``, chosen with probability proportional to shard weight.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    widening an integer type does not change assignments. Null is a valid key, and ties go to the
    higher shard ID.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("Weights cannot be negative, and one must be positive.")

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12)
        uniform = (hash_bits + 0.5) / 2**52
        return F.struct((weight / -F.log(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of ``key`` and ``tie_breakers``, giving each shard a deterministic
    pseudorandom order. Rows that tie on those columns get consecutive slots in arbitrary order.
    A shard, or even a single key, can span many partitions: rows are numbered per partition and
    then offset by cumulative row counts. No other column is inspected, so texts may be null,
    empty or long.
    """
    keyed_df = records.select(
        rendezvous_shard(F.col(key), weights).alias("shard"),
        *digest(F.col(key).cast("string"), *map(F.col, tie_breakers)),
        F.spark_partition_id().alias("salt"),
        F.struct("*").dropFields("shard", "slot").alias("row"),
    )
    sort_columns = ["shard", *DIGEST_COLUMNS, "salt"]
    numbered_df = materialize(
        keyed_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
        .withColumns(
            {"task": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
        .drop(*DIGEST_COLUMNS, "salt")
    )
    partition_stats = numbered_df.groupBy("shard", "task").agg(
        F.max("number").alias("last"), F.count("*").alias("rows")
    )
    last_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("task")) - 1
    offsets = materialize(
        partition_stats.select(
            "shard", "task", (last_slot - F.col("last")).alias("shift")
        )
    )
    return numbered_df.join(broadcast_if_small(offsets), ["shard", "task"]).select(
        "row.*", "shard", (F.col("number") + F.col("shift")).alias("slot")
    )


def plan_moves(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the records reassigned by a weight change, with ``from_shard`` and ``to_shard``.

    Rows with the same key, including null, move together. Existing ``from_shard`` and ``to_shard``
    columns are overwritten, and all others pass through. Empty input produces an empty result.
    """
    weights_by_column = {"from_shard": old_weights, "to_shard": new_weights}
    return records.withColumns(
        {
            name: rendezvous_shard(F.col(key), weights)
            for name, weights in weights_by_column.items()
        }
    ).filter("from_shard != to_shard")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet dataset partitioned by shard.

    Each file is sorted by slot. Empty shards get no partition directory, so empty input creates
    only the output directory.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
