"""Helpers for reading input directories as streams and running streaming jobs."""

import math
import threading
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dewlake import schemas
from dewlake.session import is_local
from dewlake.sources import scratch
from dewlake.sources.inputs import input_path, read_input
from dewlake.sources.warehouse import Warehouse

# Without a watermark, state is unbounded. RocksDB keeps it on disk instead of the executor heap, and changelog
# checkpointing uploads only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


def watch_folder(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the declared schema of the input table `name`."""
    reader = spark.readStream.schema(schemas.INPUT_TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", "36500d").parquet(str(folder))


def replay_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    instalments: int = 3,
    min_tasks: int = 1,
) -> DataFrame:
    """Replay a stored input table as a few micro-batches to backfill a streaming job.

    A table with at least `instalments` files is read in place. Otherwise it is first repartitioned into a scratch
    directory, with enough files to give each micro-batch `min_tasks` tasks.
    """
    df = read_input(spark, data_dir, name)
    folder = input_path(data_dir, name)
    file_count = len(df.inputFiles())
    if file_count < instalments:
        folder = scratch.new_folder(spark)
        file_count = instalments * max(df.rdd.getNumPartitions(), min_tasks)
        df.repartition(file_count).write.mode("append").parquet(folder)
    return watch_folder(spark, folder, name, math.ceil(file_count / instalments))


def create_foreach_batch_writer(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch and its ID to `process_batch`, resuming from checkpoint `name`."""
    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.checkpoint(name)
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with `STATE_SETTINGS` as defaults for unset keys, then restore the session config.

    State partitions are never coalesced, so a local session gets one per core instead of Spark's 200.
    """
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
