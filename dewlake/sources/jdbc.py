"""JDBC reads and writes. The database must be reachable from every executor."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dewlake.operators.integrity import IntegrityError
from dewlake.sources.tables import conform_columns, create_empty_df

SETTINGS_PREFIX = "spark.dewlake.jdbc."
DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
    "numPartitions": "8",
}
EVERY_ROW, NO_ROW = "1 = 1", "1 = 0"
_RANGES_PER_PROBE = 256


@dataclass(frozen=True)
class TableUpdate:
    """A delete-and-insert update that replaces the records matching the SQL predicate `replacing` with `rows`.

    If the table does not exist, it is created with `key` as its primary key and a foreign key for each entry in
    `parents`, which maps columns to the tables they reference.
    """

    table: str
    rows: DataFrame
    schema: StructType
    key: str | None = "id"
    parents: Mapping[str, str] = field(default_factory=dict)
    replacing: str = EVERY_ROW

    def creation(self) -> list[str]:
        clauses = (
            [
                f'ALTER COLUMN "{self.key}" SET NOT NULL',
                f'ADD PRIMARY KEY ("{self.key}")',
            ]
            if self.key
            else []
        )
        clauses += [
            f'ADD FOREIGN KEY ("{column}") REFERENCES {parent}'
            for column, parent in self.parents.items()
        ]
        create_sql = f"CREATE TABLE {self.table} AS SELECT * FROM {staging_name(self.table)} WITH NO DATA"
        return [
            create_sql,
            *(f"ALTER TABLE {self.table} {clause}" for clause in clauses),
        ]

    def insertion(self) -> str:
        column_list = ", ".join(f'"{name}"' for name in self.schema.names)
        return f"INSERT INTO {self.table} ({column_list}) SELECT {column_list} FROM {staging_name(self.table)}"


def staging_name(table: str) -> str:
    return f"{table}_staging"


@dataclass(frozen=True)
class Database:
    """A JDBC connection. `options` are Spark's JDBC options; `numPartitions` limits the concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a `Database` from `spark.dewlake.jdbc.url`. Other settings with that prefix become its options."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = settings.pop("url", None)
        if not url:
            raise ValueError(
                f"no database is configured: set {SETTINGS_PREFIX}url, and .user and .password if needed"
            )
        return cls(spark, url, settings)

    def scan(self, table: str, schema: StructType, key: str = "id") -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer column `key` into similar row counts."""
        bounds = self.id_bounds(table, key)
        predicates = [
            f'"{key}" >= {low} AND "{key}" < {high}'
            for low, high in zip(bounds, bounds[1:])
        ]
        if bounds:
            predicates += [
                f'"{key}" < {bounds[0]} OR "{key}" IS NULL',
                f'"{key}" >= {bounds[-1]}',
            ]
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates or None, properties=self._options()
        )
        return conform_columns(df, schema)

    def empty(self, table: str, schema: StructType) -> None:
        """Truncate the table, or create it if it is missing. Indexes are preserved where TRUNCATE is supported."""
        create_empty_df(self.spark, schema).write.jdbc(
            self.url, table, "overwrite", self._options() | {"truncate": "true"}
        )

    def append(self, df: DataFrame, table: str, schema: StructType) -> None:
        """Append `df` to the table, conformed to `schema`. Each task is one transaction."""
        conform_columns(df, schema).write.jdbc(
            self.url, table, "append", self._options()
        )

    def fill(
        self, df: DataFrame, table: str, schema: StructType, max_attempts: int = 3
    ) -> None:
        """Truncate or create a table and load `df`, which should be cheap to recompute.

        If an executor is lost just after a task commits, the task is retried and inserts duplicates. The final row
        count check detects this, and the table is then reloaded.
        """
        expected_count = df.count()
        for _ in range(max_attempts):
            self.empty(table, schema)
            self.append(df, table, schema)
            if self.row_count(table) == expected_count:
                return
        raise IntegrityError(
            f"{table} does not hold the expected {expected_count} rows after {max_attempts} attempts"
        )

    def apply(self, updates: Iterable[TableUpdate]) -> None:
        """Apply all `updates` atomically. Parent tables must be listed before their children.

        Executors load a staging table for each update. A single database transaction then deletes the old rows, child
        tables first, and inserts the staged rows, so a partial update is never visible or left behind by a crash.
        """
        updates = list(updates)
        for update in updates:
            self.fill(update.rows, staging_name(update.table), update.schema)
        self.execute(
            *(
                statement
                for update in updates
                if not self.has_table(update.table)
                for statement in update.creation()
            ),
            *(
                f"DELETE FROM {u.table} WHERE {u.replacing}"
                for u in reversed(updates)
                if u.replacing != NO_ROW
            ),
            *(update.insertion() for update in updates),
        )

    def execute(self, *statements: str) -> None:
        """Run statements that return no rows, in one transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def has_table(self, table: str) -> bool:
        try:
            self.spark.read.jdbc(self.url, table, properties=self._options())
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def row_count(self, table: str) -> int:
        return self.ask(f'SELECT COUNT(*) AS "n" FROM {table}')[0][0]

    def id_bounds(self, table: str, key: str = "id") -> list[int]:
        """Compute id boundaries that split a table into `numPartitions` similarly sized ranges, even with skewed ids.

        The database counts rows per bucket of the id range, and oversized buckets are split again. A fixed stride
        between the minimum and maximum id would put nearly all rows in one task if a few ids are outliers.
        """
        aggregates = (
            f'MIN("{key}") AS "low", MAX("{key}") AS "high", COUNT("{key}") AS "n"'
        )
        pending = self.ask(f"SELECT {aggregates} FROM {table}")
        rows_per_partition = pending[0][2] / int(self._options()["numPartitions"])
        bounds, cumulative_rows = [], 0
        while pending and rows_per_partition:
            low, high, bucket_rows = pending.pop()
            if bucket_rows > max(rows_per_partition / 2, 1) and high > low:
                bucket_width = (high - low) // _RANGES_PER_PROBE + 1
                filtered_table = f'{table} WHERE "{key}" BETWEEN {low} AND {high}'
                subquery = f'SELECT "{key}", "{key}" / {bucket_width} AS "slice" FROM {filtered_table}'
                pending += sorted(
                    self.ask(
                        f'SELECT {aggregates} FROM ({subquery}) s GROUP BY "slice"'
                    ),
                    reverse=True,
                )
                continue
            if cumulative_rows >= rows_per_partition * (len(bounds) + 1):
                bounds.append(low)
            cumulative_rows += bucket_rows
        return bounds

    def _options(self) -> dict[str, str]:
        return DEFAULT_OPTIONS | self.options

    def ask(self, query: str) -> list[tuple]:
        """Push a query down to the database and collect its result, which should be small."""
        return self.spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._options()
        ).collect()
