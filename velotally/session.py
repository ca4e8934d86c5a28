"""Spark session configuration and execution helpers."""

import math
import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Tables have few partition directories, so a task can write to all of them without sorting its rows.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Performance tuning only; these settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Counts compress to a few bytes per row, so even a small file or shuffle benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    **WRITE_SETTINGS,
}
# Streaming state keys never expire, so store state on disk rather than on the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A count row takes a few bytes on disk but on the order of a hundred in a sort or hash table.
ROWS_PER_TASK = 1_000_000

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the given settings, using the recommended settings as defaults."""
    builder = (
        SparkSession.builder.appName("velotally")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_defaults(spark, RECOMMENDED_SETTINGS)
    return spark


@contextmanager
def defaults_for_now(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply settings that are not already set on the session, and unset them on exit.

    Settings are reference-counted, so one shared by overlapping contexts stays set until the last context exits.
    """
    with _ref_counts_lock:
        keys = {key for key in settings if _setting_ref_counts[spark, key]}.union(
            _apply_defaults(spark, settings)
        )
        _setting_ref_counts.update((spark, key) for key in keys)
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def size_tasks_by_row_count(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context whose defaults size a stored table's scan and shuffle tasks by row count, not bytes."""
    spark = df.sparkSession
    n_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.files.minPartitionNum": str(
            max(n_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(n_tasks, n_partitions)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return defaults_for_now(spark, settings)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that a small one does not leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _apply_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
