"""Column and DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.sources import storage

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DIGEST_COLUMNS = ["digest_high", "digest_low"]

_BITMAP_WORDS = 1 << 18


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_working_{uuid.uuid4().hex}"


def digest(*values: Column) -> list[Column]:
    """Return a 128-bit hash of ``values`` as the two long columns in :data:`DIGEST_COLUMNS`."""
    hash_inputs = [part for value in values for part in (value.isNull(), value)]
    return [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name) for name in DIGEST_COLUMNS
    ]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without recomputing or copying ``value`` on each reference."""
    return F.transform(F.array(value), func)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names.

    The struct goes through a generator so that filters on its fields do not recompute it.
    """
    temp_name = temp_column_name()
    with_struct_df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    return (
        with_struct_df.drop(*with_struct_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    The keys are hashed into a fixed-size bitmap, which is broadcast. The false positive rate
    grows with the number of keys.
    """
    word_index_column = temp_column_name()
    bits_column = temp_column_name()
    hash_sql = f"xxhash64(string(`{key}`))"
    word_index = F.expr(f"pmod({hash_sql} >> 6, {_BITMAP_WORDS})")
    bit_mask = F.expr(f"1L << int({hash_sql} & 63)")
    bitmap_df = keys_df.groupBy(word_index.alias(word_index_column)).agg(
        F.bit_or(bit_mask).alias(bits_column)
    )
    is_set = (word_index == F.col(word_index_column)) & (
        F.col(bits_column).bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bitmap_df), is_set, "left_semi")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, let Spark delete each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed Parquet to the shared scratch directory and read it back.

    This truncates the lineage and survives executor loss. The upstream shuffle files are no
    longer needed, so their disk space is freed.
    """
    spark = df.sparkSession
    path = f"{storage.create_scratch_dir(spark, 'corpus')}/rows"
    with freeing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build`` and delete its intermediate tables."""
    path = f"{storage.create_scratch_dir(spark, 'corpus')}/rows"
    with storage.scratch_scope(), freeing_shuffles(spark):
        df = build()
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
