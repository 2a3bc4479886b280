"""Spark session setup, tuning configuration and concurrent job execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

HOT_KEY_ROWS_CONF = "spark.crewlens.hotKeyRows"
BROADCAST_BYTES_CONF = "spark.crewlens.broadcastBytes"

# These settings only affect performance and resource usage. Jobs return the same rows without them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("crewlens").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "50000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 * 1024 * 1024)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle tasks for this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_in_parallel(
    spark: SparkSession,
    jobs: Mapping[K, Callable[[], T]],
    max_workers: int | None = None,
) -> dict[K, T]:
    """Run independent jobs concurrently so that one job's short stages do not leave the cluster idle.

    ``max_workers`` limits concurrency if given. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers or max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
