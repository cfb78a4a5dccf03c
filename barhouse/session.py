"""Spark session setup and execution helpers. Library functions accept any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with history, so keep it in RocksDB and checkpoint only the changelog.
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing a Python call site for every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run has many short steps; a larger cache avoids evicting and recompiling their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Sessions use no artifacts, and artifact isolation slows every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Sorting TASK_ROWS bars takes about 100 MB. Below _LEAST_TASK_ROWS, a task is not worth its overhead.
TASK_ROWS, _LEAST_TASK_ROWS = 500_000, 20_000


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the deployment."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("barhouse").config(map=options).getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, unless a provider is already set."""
    if is_unset := spark.conf.get(_STATE_STORE, None) is None:
        spark.conf.set(_STATE_STORE, SESSION_SETTINGS[_STATE_STORE])
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_STATE_STORE)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Return a task count that caps rows per task and uses all cores unless the input is small."""
    return max(
        1,
        ceil(rows / TASK_ROWS),
        min(rows // _LEAST_TASK_ROWS, spark.sparkContext.defaultParallelism),
    )


def repartition_by_key(df: DataFrame, *key: str, rows: int = 0) -> DataFrame:
    """Repartition by key with an explicit partition count, ahead of compute-heavy work.

    AQE sizes partitions by bytes alone, but does not coalesce an explicit count. If ``rows`` gives the
    expected downstream row count, partitions are added as needed to average at most ``TASK_ROWS`` each.
    """
    return df.repartition(
        max(shuffle_partitions(df.sparkSession), ceil(rows / TASK_ROWS)), *key
    )


def group_round_robin(df: DataFrame, number: str) -> GroupedData:
    """Group by the zero-based index column ``number``, assigning groups to partitions round-robin.

    Each group is sized to fill a task, and hash partitioning would give some tasks several groups and
    others none.
    """
    indexed_df = df.withColumn(number, df[number].cast("int"))
    return indexed_df.repartitionById(
        shuffle_partitions(df.sparkSession), number
    ).groupBy(number)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC so that executors delete the shuffle files of finished jobs.

    Spark only cleans up shuffle files after a GC, which may otherwise not run for 30 minutes.
    """
    spark._jvm.System.gc()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
