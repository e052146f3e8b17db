"""Parquet tables with a declared schema."""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dewlake.session import run_concurrently
from dewlake.sources import files

Transform = Callable[[DataFrame], DataFrame]


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. A missing column raises instead of defaulting to null."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return conform_columns(
        spark.range(0).selectExpr(*(f"NULL AS `{name}`" for name in schema.names)),
        schema,
    ).limit(0)


@dataclass(frozen=True)
class Table:
    """A table backed by a Parquet directory. A table that was never written reads as empty.

    Incrementally loaded tables store each load in a `part=<name>` partition, called a part. Rewriting a part overwrites
    it, so retries are idempotent, and any Parquet reader sees the parts as one partitioned table.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self, exclude_part: str | int | None = None) -> DataFrame:
        """Read the table, optionally excluding one part through partition pruning."""
        df = self._scan([self.path] if self.exists() else [])
        if exclude_part is not None and "part" in df.columns:
            df = df.filter(df["part"].cast("string") != str(exclude_part))
        return df.drop("part")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. `df` must not read from this table; use `DoubleBufferedTable` for that."""
        conform_columns(df, self.schema).write.mode("overwrite").parquet(self.path)

    def append(self, df: DataFrame, partition_by: str | None = None) -> None:
        conform_columns(df, self.schema).write.parquet(
            self.path, mode="append", partitionBy=partition_by
        )

    def replace_partitioned_part(self, name: int, df: DataFrame, column: str) -> None:
        """Write a part, partitioned by `column` and then `part`. Dynamic overwrite makes retries idempotent."""
        writer = (
            conform_columns(df, self.schema)
            .withColumn("part", F.lit(name))
            .write.partitionBy(column, "part")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read_partitions(self, column: str, values: Iterable) -> DataFrame:
        """Read the given partitions of `column`, including the `part` column, without listing other partitions."""
        schema = StructType([*self.schema]).add("part", "long")
        paths = [
            path
            for value in values
            if files.exists(self.spark, path := f"{self.path}/{column}={value}")
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)

    def catch_up(self, source: Table, transform: Transform) -> None:
        """Incrementally refresh this table by applying `transform` to the new or changed parts of `source`.

        `transform` must be row-wise. Each output part gets a marker file identifying the source files it was built from.
        """
        if source._has_loose_files():
            return self.replace(transform(source.read()))
        if not self._mirrors(source):
            empty_df = create_empty_df(self.spark, self.schema).withColumn(
                "part", F.lit("")
            )
            empty_df.write.parquet(self.path, mode="overwrite", partitionBy="part")

        def refresh_part(name: str, version: str) -> None:
            self.part(name).replace(transform(source.part(name).read()))
            self.part(name).note(f"from_{version}")

        run_concurrently(
            self.spark,
            *(
                partial(refresh_part, *stale)
                for stale in self.lagging_parts(source).items()
            ),
        )

    def lagging_parts(self, source: Table) -> dict[str, str]:
        """Map each part that `catch_up` would refresh to a hash of its source file names, which is unique per write."""
        file_names = defaultdict(str)
        for path in files.glob_paths(self.spark, source.path, "part=*/part-*"):
            file_names[path.parent.name.removeprefix("part=")] += path.name
        synced_versions = self.notes("from_") if self._mirrors(source) else {}
        versions = {
            part: hashlib.sha256(names.encode()).hexdigest()[:24]
            for part, names in file_names.items()
        }
        return {
            part: version
            for part, version in versions.items()
            if version not in synced_versions
        }

    def only_grows_with(self, source: Table) -> bool:
        """Return whether `catch_up` would be append-only, adding parts without changing existing rows."""
        return self._mirrors(source) and not self.lagging_parts(source).keys() & set(
            self.part_names()
        )

    def publish(self, name: str) -> None:
        """Register the current files in the catalog as `name`, which must be unused or point to a sibling directory."""
        catalog = self.spark.catalog
        if not catalog.tableExists(name):
            catalog.createTable(
                name, self.path, "parquet", self.schema, recursiveFileLookup="true"
            )
            return
        details = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
        ).collect()[0][0]
        location = json.loads(details).get("location", "")
        if dirname(self.path) not in (dirname(location), dirname(unquote(location))):
            raise ValueError(f"{name} is already the name of the table at {location}")
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            args={"name": name, "path": self.path},
        )
        catalog.refreshTable(name)

    def part(self, name: str | int) -> Table:
        return Table(self.spark, f"{self.path}/part={name}", self.schema)

    def mark_finished(self) -> None:
        """Write a completion marker for this table or part. Overwriting the data removes the marker."""
        self.note("finished")

    def note(self, marker_name: str) -> None:
        """Create a marker file in the table directory. It lasts until the next overwrite."""
        files.touch(self.spark, f"{self.path}/_{marker_name}")

    def notes(self, prefix: str) -> set[str]:
        """Return the suffixes of the markers that start with `prefix`, across all parts."""
        return {
            path.name[len(prefix) + 1 :]
            for path in files.glob_paths(self.spark, self.path, f"part=*/_{prefix}*")
        }

    def is_finished(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_finished")

    def part_names(self) -> list[str]:
        return [
            folder.name.removeprefix("part=")
            for folder in files.glob_paths(self.spark, self.path, "part=*")
        ]

    def finished_parts(self) -> list[str]:
        """Return the names of the parts that have a completion marker, in order."""
        markers = files.glob_paths(self.spark, self.path, "part=*/_finished")
        return [marker.parent.name.removeprefix("part=") for marker in markers]

    def read_parts(self, names: Iterable[str]) -> DataFrame:
        return self._scan([self.part(name).path for name in names]).drop("part")

    def _has_loose_files(self) -> bool:
        return bool(files.glob_paths(self.spark, self.path, "part-*"))

    def _mirrors(self, source: Table) -> bool:
        both_partitioned = not (self._has_loose_files() or source._has_loose_files())
        return both_partitioned and set(self.part_names()) <= set(source.part_names())

    def _scan(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )


@dataclass(frozen=True)
class DoubleBufferedTable:
    """A table that can be overwritten from a query on itself, and while it has concurrent readers.

    Writes alternate between two directories. Data is written to the inactive one and then committed with a version
    marker file, so an interrupted write leaves the previous version active. Only one writer at a time is supported,
    and a DataFrame from `read` stays valid until the second `replace` after it.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return self._version() > 0

    def read(self) -> DataFrame:
        version = self._version()
        return self._sides().read_parts([str(version % 2)] if version else [])

    def replace(self, df: DataFrame) -> None:
        version = self._version() + 1
        inactive_buffer = self._sides().part(version % 2)
        inactive_buffer.replace(df)
        inactive_buffer.note(f"version_{version}")

    def current(self) -> Table:
        return self._sides().part(self._version() % 2)

    def _sides(self) -> Table:
        return Table(self.spark, self.path, self.schema)

    def _version(self) -> int:
        return max(map(int, self._sides().notes("version_")), default=0)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table whose upserts are appended to `versions` and merged to one row per key on read by `resolve`.

    Duplicate rows must not affect the result of `resolve`, which makes every write idempotent. The table is compacted
    once it exceeds twice its last compacted size plus `slack_bytes`, so compaction costs no more than appending.
    """

    versions: DoubleBufferedTable
    resolve: Transform
    slack_bytes: int = 4 << 20

    def read(self) -> DataFrame:
        return conform_columns(self.resolve(self.versions.read()), self.versions.schema)

    def add(self, df: DataFrame) -> None:
        if not self.versions.exists():
            return self._rewrite(df)
        spark = self.versions.spark
        current = self.versions.current()
        current.append(df)
        compacted_sizes = (
            int(marker.name.removeprefix("_bytes_"))
            for marker in files.glob_paths(spark, current.path, "_bytes_*")
        )
        if (
            files.get_size_bytes(spark, current.path)
            > 2 * next(compacted_sizes, 0) + self.slack_bytes
        ):
            self._rewrite(self.read())

    def _rewrite(self, df: DataFrame) -> None:
        self.versions.replace(df)
        current = self.versions.current()
        current.note(f"bytes_{files.get_size_bytes(current.spark, current.path)}")


@dataclass(frozen=True)
class DoubleBufferedTableGroup:
    """Double-buffered tables committed atomically. The latest version marker records each table's active buffer."""

    spark: SparkSession
    path: str
    schemas: Mapping[str, StructType]

    def exists(self) -> bool:
        return self._marker()[0] > 0

    def current(self) -> dict[str, Table]:
        return self._tables(self._marker()[1])

    def idle(self) -> dict[str, Table]:
        return self._tables(self._marker()[1].translate(str.maketrans("ab", "ba")))

    def switch_to(self, tables: Mapping[str, Table]) -> None:
        buffers = "".join(tables[name].path[-1] for name in self.schemas)
        files.touch(
            self.spark, f"{self.path}/_versions/{self._marker()[0] + 1:09}_{buffers}"
        )

    def _tables(self, buffers: str) -> dict[str, Table]:
        table_buffers = zip(self.schemas.items(), buffers)
        return {
            name: Table(self.spark, f"{self.path}/{name}/{buffer}", schema)
            for (name, schema), buffer in table_buffers
        }

    def _marker(self) -> tuple[int, str]:
        markers = files.glob_paths(self.spark, self.path, "_versions/[0-9]*")
        version, buffers = (
            markers[-1].name.split("_") if markers else (0, "a" * len(self.schemas))
        )
        return int(version), buffers
