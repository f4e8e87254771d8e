"""Salted joins that distribute the rows of a hot key across many tasks.

Adaptive query execution detects skew by compressed size, so it misses duplicate rows, which
compress extremely well. These joins detect skew from per-key row counts instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.frames import DIGEST_COLUMNS, digest, text_bytes, temp_column_name
from offerloom.operators.joins import broadcast_if_few_rows
from offerloom.session import shuffle_partitions

SALT_BUCKETS_PER_TASK = 4


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    counts: DataFrame,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``join_keys``, salting hot keys.

    ``counts`` is a materialized table of ``join_keys`` and a row ``count``, which may be split over
    several rows. It affects only partitioning, never the result. A key gets one salt bucket per
    quarter of an average task's rows, so fewer than four keys per task are salted, and only their
    hashes are broadcast. A key's rows in ``lookup`` are replicated to each of its buckets.

    The salt is derived from the input partition id and ``spread_by``, so it is stable on retry.
    """
    hash_col = temp_column_name()
    buckets_col = temp_column_name()
    salt_col = temp_column_name()
    total_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    rows_per_bucket = (counts.agg(F.sum("count")).first()[0] or 0) // total_buckets + 1
    buckets_per_key = counts.groupBy(F.xxhash64(*join_keys).alias(hash_col)).agg(
        F.ceil(F.sum("count") / rows_per_bucket).alias(buckets_col)
    )
    hot_keys = broadcast_if_few_rows(
        buckets_per_key.filter(F.col(buckets_col) > 1), total_buckets
    )

    def with_bucket_counts(side: DataFrame) -> DataFrame:
        return side.join(hot_keys, F.xxhash64(*join_keys) == F.col(hash_col), "left")

    n_buckets = F.coalesce(buckets_col, F.lit(1))
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *spread_by), n_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    salted = (
        with_bucket_counts(df)
        .withColumn(salt_col, row_salt)
        .drop(hash_col, buckets_col)
    )
    replicated = (
        with_bucket_counts(lookup)
        .withColumn(salt_col, all_salts)
        .drop(hash_col, buckets_col)
    )
    return salted.join(replicated, [*join_keys, salt_col], "left").drop(salt_col)


def join_on_text_digest(
    docs: DataFrame, lookup: DataFrame, counts: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup`` on text digest, adding the matched row as the struct ``output_col``.

    ``counts`` holds the document ``count`` for each digest.
    """
    join_keys = [temp_column_name() for _ in DIGEST_COLUMNS]
    aliased_keys = [
        F.col(digest_col).alias(key_col)
        for digest_col, key_col in zip(DIGEST_COLUMNS, join_keys)
    ]
    return salted_join(
        docs.withColumns(dict(zip(join_keys, digest(text_bytes())))),
        lookup.select(*aliased_keys, F.struct("*").alias(output_col)),
        join_keys,
        counts.select(*aliased_keys, "count"),
    ).drop(*join_keys)
