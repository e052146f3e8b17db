"""SparkSession setup and parallelism helpers."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Joins rely on adaptive execution to split skewed keys. A run repeats several hundred plan fragments per batch, which
# compile only once with the larger codegen cache. Capturing each column's call site would double plan-building time.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ROWS_PER_TASK = 1_000_000
_MAX_CONCURRENT_ACTIONS = 8


def build_session(app_name: str = "dewlake") -> SparkSession:
    """Get or create the SparkSession for the CLI. Master, memory and parallelism are left to `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in one process."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def repartition_across_cores(stored: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a file-backed DataFrame across all cores for CPU-intensive work.

    A highly compressed file that fits in one scan task can take minutes of parsing or model fitting. A table with no
    more partitions than cores is therefore repartitioned; a larger one is returned unchanged to avoid a shuffle.
    """
    num_cores = stored.sparkSession.sparkContext.defaultParallelism
    return (
        stored
        if stored.rdd.getNumPartitions() > num_cores
        else stored.repartition(num_cores, unique_key)
    )


def repartition_by_workload(df: DataFrame, expected_rows: int, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` for a step that processes `expected_rows` in total, about `ROWS_PER_TASK` per task.

    Spark sizes tasks by compressed input bytes, which is a poor estimate when each row fans out into many.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(num_cores, math.ceil(expected_rows / ROWS_PER_TASK)), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets a small job use the cores that a large one leaves idle. If an action fails, its error is raised only
    after all have finished, so no writes are still in progress when the caller sees it.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [_submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Any]
) -> Future:
    """Run `action` in a thread that inherits the caller's job group, scheduler pool and scratch folder."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
