"""Helpers for applying Python functions to size-bounded Arrow batches in Spark tasks."""

import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import offerloom
from offerloom.llm.frames import with_struct_fields

SLICE_BYTES = 4 * 1024 * 1024

_shipped_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that they do not need it installed."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package_dir = Path(offerloom.__file__).parent
    archive_path = (
        Path(SparkFiles.getRootDirectory())
        / "outgoing"
        / f"{package_dir.name}-code.zip"
    )
    if not archive_path.exists():
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
    context.addPyFile(str(archive_path))
    _shipped_contexts.add(context)


def slice_batch(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose first column holds at most ``max_bytes`` plus one value.

    The first column must contain binary values or numeric lists.
    """
    if batch.num_rows:
        first_column = batch.column(0)
        if pa.types.is_list(first_column.type):
            sizes = 8 * pc.list_value_length(first_column).fill_null(
                0
            ).to_numpy().astype(np.int64)
        else:
            sizes = pc.binary_length(first_column).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )


def _with_udf_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[[pa.RecordBatch, pa.StructType], pa.StructArray],
    schema_ddl: str,
) -> DataFrame:
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_batch(pa.RecordBatch.from_struct_array(batch)):
                yield func(chunk, arrow_type)

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(df, compute_udf(input_struct))


def with_computed_columns(
    df: DataFrame, inputs: Sequence[Column], func: Callable[..., tuple], schema_ddl: str
) -> DataFrame:
    """Add columns computed by calling ``func(*inputs)`` on each row.

    ``schema_ddl`` declares the new columns, for example ``"n long, ok boolean"``. The size of the
    first input limits how many rows are deserialized from Arrow at a time.
    """

    def apply_to_rows(
        batch: pa.RecordBatch, arrow_type: pa.StructType
    ) -> pa.StructArray:
        values = [column.to_pylist() for column in batch.columns]
        return pa.array(list(map(func, *values)), arrow_type)

    return _with_udf_columns(df, inputs, apply_to_rows, schema_ddl)


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Vectorized :func:`with_computed_columns`: ``func`` takes and returns one array per column."""

    def apply_to_batch(
        batch: pa.RecordBatch, arrow_type: pa.StructType
    ) -> pa.StructArray:
        return pa.record_batch(
            func(*batch.columns), schema=pa.schema(arrow_type)
        ).to_struct_array()

    return _with_udf_columns(df, inputs, apply_to_batch, schema_ddl)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    ``func`` must yield lists of column values that match ``schema_ddl``.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = pa.schema(to_arrow_type(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in func(batches):
            yield pa.record_batch(list(values), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Split the Arrow batches of ``df`` with :func:`slice_batch` and apply ``func`` per slice."""
    return map_partitions(
        df,
        lambda batches: (
            func(chunk) for batch in batches for chunk in slice_batch(batch, max_bytes)
        ),
        schema_ddl,
    )


def map_buckets(
    df: DataFrame,
    bucket_column: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete buckets, sorted by ``bucket_column``.

    Each batch holds many small buckets to avoid one Python call per bucket. The caller must
    ensure that every bucket is small.
    """

    def process_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            bucket_ids = batch[bucket_column].to_numpy()
            last_bucket_start = int(np.searchsorted(bucket_ids, bucket_ids[-1]))
            carryover = [batch.slice(last_bucket_start)]
            if last_bucket_start:
                yield func(batch.slice(0, last_bucket_start))
        yield from map(func, carryover)

    sorted_df = df.repartition(bucket_column).sortWithinPartitions(bucket_column)
    return map_partitions(sorted_df, process_buckets, schema_ddl)


class BoundedCache(dict):
    """Memoization cache that holds at most ``capacity`` results of ``compute``.

    When full, it evicts the newest quarter of its entries, as frequent keys tend to appear early.
    """

    def __init__(self, compute: Callable, capacity: int):
        self.compute = compute
        self.capacity = capacity

    def __missing__(self, key):
        if len(self) >= self.capacity:
            for _ in range(self.capacity // 4 + 1):
                self.popitem()
        value = self[key] = self.compute(key)
        return value
