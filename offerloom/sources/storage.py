"""Helpers for Hadoop-compatible file systems and scratch tables on shared storage."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.session import Item, run_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LOCAL_DIR_KEY = "spark.offerloom.singleMachineFolder"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a full URI using Spark's default scheme and working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to avoid several Py4J calls per path.
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in joined.split("\n") if path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files under ``path`` are added, removed or resized."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return "absent"
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return (
        f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {mtime}"
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a progress marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, failing if it already exists."""
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    write_text_file(spark, temp_path, text)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by :func:`write_text_file`, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It gets a temporary folder, which is removed
    when the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    if not spark.conf.get(_LOCAL_DIR_KEY, None):
        shared_dir = f"file://{tempfile.mkdtemp(prefix='offerloom-')}"
        fs, hadoop_path = _get_fs_and_path(spark, shared_dir)
        fs.deleteOnExit(hadoop_path)
        spark.conf.set(_LOCAL_DIR_KEY, shared_dir)
    return spark.conf.get(_LOCAL_DIR_KEY)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique scratch directory under the shared directory.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    scratch_dir = (
        f"{get_shared_dir(spark).rstrip('/')}/offerloom-{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    if scope := _scratch_scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running streams do not leak them."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that a partitioned write avoids one small file per task and partition.

    Adaptive query execution splits large partitions across tasks according to their size.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    return df.to(schema.toNullable())


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), even: bool = True
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss and truncates the lineage, so downstream plans
    stay small and benefit from column and partition pruning. Pass ``even=False`` to skip the
    rebalance shuffle when the rows are already mostly clustered by ``partition_by``.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    output_df = rebalance_for_write(df, partition_by) if even else df
    output_df.write.partitionBy(*partition_by).parquet(path)
    return conform_to_schema(spark.read.schema(df.schema).parquet(path), df.schema)


def materialize_in_parallel(
    spark: SparkSession,
    build_df: Callable[[Item], DataFrame],
    items: Iterable[Item],
    schema: StructType,
) -> DataFrame:
    """Materialize ``build_df(item)`` for all items concurrently into one scratch table.

    Each item runs as a separate job. A union would instead ship every branch's dependencies,
    such as a model, to the tasks of all branches.
    """
    scratch_dir = create_scratch_dir(spark, "parts")

    def write_part(indexed_item: tuple[int, Item]) -> None:
        index, item = indexed_item
        conform_to_schema(build_df(item), schema).write.parquet(
            f"{scratch_dir}/{index}"
        )

    run_concurrently(spark, write_part, enumerate(items))
    return spark.read.schema(schema).parquet(scratch_dir, recursiveFileLookup=True)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from values on the driver, such as fitted statistics."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
