"""Access to the tables stored under the warehouse root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dewlake import schemas
from dewlake.layer import ENTITY_TYPES, Layer
from dewlake.sources import files, scratch
from dewlake.sources.tables import DoubleBufferedTable, DoubleBufferedTableGroup, Table


class Warehouse:
    """The tables in `schemas.TABLES` and `schemas.DOUBLE_BUFFERED_TABLES`, under a root accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory that lasts until the application ends."""
        return cls(spark, scratch.new_folder(spark))

    def table(self, name: str) -> Table:
        if name.startswith("gold/"):
            return self.star().current()[name.removeprefix("gold/")]
        return Table(self.spark, f"{self.root}/{name}", schemas.TABLES[name])

    def star(self) -> DoubleBufferedTableGroup:
        """Return the gold star schema tables, which are replaced atomically as a group."""
        return DoubleBufferedTableGroup(
            self.spark, f"{self.root}/gold", schemas.STAR_TABLES
        )

    def swapped_table(self, name: str) -> DoubleBufferedTable:
        return DoubleBufferedTable(
            self.spark, f"{self.root}/{name}", schemas.DOUBLE_BUFFERED_TABLES[name]
        )

    def layer(self, name: str) -> Layer:
        """Read the tables of the `bronze` or `silver` layer."""
        return Layer(
            *(
                self.table(f"{name}/{entity_type}").read()
                for entity_type in ENTITY_TYPES
            )
        )

    def checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, stored with its tables because neither is usable alone."""
        return f"{self.root}/checkpoints/{job_name}"
