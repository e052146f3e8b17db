"""Intermediate results on shared storage, where they survive executor loss.

This process creates each scratch folder with a random name. They are the only folders the library ever deletes.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from dewlake.session import is_local
from dewlake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured folder for intermediate data. The setting is optional only in local mode."""
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not folder and not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return folder or tempfile.gettempdir()


def new_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder, to be deleted when the application exits."""
    parent = _enclosing_folder.get() or get_shared_folder(spark).rstrip("/")
    path = f"{parent}/dewlake-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they do not accumulate across batches."""
    scope_folder = new_folder(spark)
    token = _enclosing_folder.set(scope_folder)
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
        _delete_folder(spark, scope_folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and read them back from shared storage.

    This truncates the lineage, freezes nondeterministic values, and gives the planner the actual result size for
    broadcast decisions. Downstream reads get column pruning as with any Parquet table.
    """
    return _write_and_read(rows, new_folder(rows.sparkSession))


class RollingCheckpoint:
    """A checkpoint for iterative computations that retains only the latest iteration.

    Checkpoints belong to the scratch scope in which this object was created. An iteration can therefore be computed
    in its own `short_lived` block, and its checkpoint outlives that block.
    """

    def __init__(self) -> None:
        self._folder: str | None = None
        self._origin = copy_context()

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and delete the previous checkpoint, which can no longer be read."""
        previous_folder, self._folder = self._folder, self._origin.run(
            new_folder, rows.sparkSession
        )
        checkpointed = _write_and_read(rows, self._folder)
        if previous_folder:
            _delete_folder(rows.sparkSession, previous_folder)
        return checkpointed


def _write_and_read(rows: DataFrame, scratch_folder: str) -> DataFrame:
    rows.write.mode("append").parquet(scratch_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_folder)


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, hadoop_path = files.get_filesystem_and_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
