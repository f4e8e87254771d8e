"""Spark session configuration and helpers for repartitioning and concurrent job submission."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS_SETTING = "spark.offerloom.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 8

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results.

    Streaming state has one row per customer, so the state store defaults to off-heap RocksDB.
    """
    builder = SparkSession.builder.appName("offerloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    return spark


def single_machine_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return settings for small local workloads: one shuffle partition per core, low memory use."""
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:-UseAdaptiveSizePolicy -Xms1g -Xmn400m -XX:MetaspaceSize=400m"
        ),
    }


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_with_min_tasks(
    df: DataFrame, min_tasks: float, *cols: str
) -> DataFrame:
    """Repartition by ``cols``, forcing ``min_tasks`` partitions if Spark might use fewer.

    Adaptive query execution coalesces shuffle partitions by size, down to about one per core,
    regardless of downstream compute cost. It does not override an explicit partition count.
    """
    spark = df.sparkSession
    parallelism = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return (
        df.repartition(math.ceil(min_tasks), *cols)
        if min_tasks > parallelism
        else df.repartition(*cols)
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``action`` on each item in a thread pool and return the results in input order.

    Each action submits its own distributed Spark jobs. Running them concurrently keeps executors
    busy while a job is between stages. Worker threads inherit job groups and tags.
    """
    max_workers = int(
        spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS))
    )
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
