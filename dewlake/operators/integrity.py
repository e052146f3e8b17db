"""Checks for database constraints that Parquet does not enforce, as queries that return the violations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewlake.operators.joins import salted_lookup


class IntegrityError(ValueError):
    """Raised when a table violates a constraint that downstream layers depend on."""


def find_duplicate_keys(df: DataFrame, key: str, nullable: bool = True) -> DataFrame:
    """Return the duplicate values of `key`: `key_value` as a string, `row_count` and the lowest id as `first_id`.

    Nulls are ignored if the key is `nullable`; otherwise even a single null is a violation.
    """
    checked_df = df.filter(F.col(key).isNotNull()) if nullable else df
    return (
        checked_df.groupBy(key)
        .agg(F.count("*").alias("row_count"), F.min("id").alias("first_id"))
        .filter((F.col("row_count") > 1) | F.col(key).isNull())
        .select(F.col(key).cast("string").alias("key_value"), "row_count", "first_id")
    )


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return `id` and `missing_id` for the rows whose non-null `foreign_key` matches no id in `parent_df`."""
    references = child_df.filter(F.col(foreign_key).isNotNull()).select(
        "id", F.col(foreign_key).alias("missing_id")
    )
    parent_ids = parent_df.select(F.col("id").alias("missing_id"))
    return salted_lookup(
        references, parent_ids, "missing_id", "id", how="left_anti"
    ).select("id", "missing_id")


def find_overlong_values(
    df: DataFrame, id_col: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return one row per value that exceeds its column's maximum length in characters, using a single scan."""
    column_lengths = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.length(name).alias("actual_length"),
                F.lit(max_length).alias("max_length"),
            )
            for name, max_length in max_lengths.items()
        )
    )
    return (
        df.filter(first_overlong_column(max_lengths).isNotNull())
        .select(F.col(id_col).alias("row_id"), F.inline(column_lengths))
        .filter(F.col("actual_length") > F.col("max_length"))
    )


def first_overlong_column(max_lengths: Mapping[str, int]) -> Column:
    """Return the name of the first column that exceeds its maximum length, or null if none does."""
    return F.coalesce(
        *(
            F.when(F.length(name) > max_length, name)
            for name, max_length in max_lengths.items()
        )
    )
