"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it may account for more than 1 / MAX_HOT_KEYS of the rows, so a table has at most this many.
MAX_HOT_KEYS = 100


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def skew_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Equi-join `rows` to `table`, allowing for skewed join keys in `rows`.

    Spark broadcasts `table` if it is small enough and otherwise shuffles both sides, splitting skewed partitions into
    several tasks. It splits them only in a join that owns both its shuffles, not in one that shares a partitioning
    with an upstream or downstream aggregation on the same keys. Adding the keys' hash as a join key prevents that
    sharing without changing which rows match.
    """
    hash_col = unique_column_name(rows, "_hash")
    key_hash = F.hash(*keys)
    return (
        rows.withColumn(hash_col, key_hash)
        .join(table.withColumn(hash_col, key_hash), [*keys, hash_col], how)
        .drop(hash_col)
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    row_id: str,
    how: str = "inner",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Run a `skew_join` with hot keys salted by `row_id`. A null key can be hot like any other.

    Spark detects skew from compressed partition sizes, so it misses a hot key whose rows compress well. Only the rows
    of `table` with hot keys are replicated for every salt value. Hot keys are found by scanning the key columns of
    `rows`, or of `hot_in` if that has the same hot keys and is cheaper to read. Salting is skipped for streams, and
    when `table` is small enough to be broadcast instead.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    if rows.isStreaming:
        return skew_join(rows, table, *keys, how=how)
    hot_hashes = (
        (hot_in or rows)
        .select(F.hash(*keys).alias("key"))
        .freqItems(["key"], 1 / MAX_HOT_KEYS)
        .first()[0]
    )
    salt_col = unique_column_name(rows, "_salt")
    num_partitions = get_shuffle_partitions(rows)
    num_salts = F.when(F.hash(*keys).isin(hot_hashes), num_partitions).otherwise(1)
    salted_rows = rows.withColumn(
        salt_col, F.pmod(F.xxhash64(row_id), num_salts).cast("int")
    )
    replicated_table = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return skew_join(salted_rows, replicated_table, *keys, salt_col, how=how).drop(
        salt_col
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the planner's size estimate for `table` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union several DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
