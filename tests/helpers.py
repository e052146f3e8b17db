"""Helpers for building small test tables and comparing results."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from dewlake import schemas


def day(day_of_month, hour=0):
    """Return a datetime in April 2025."""
    return datetime(2025, 4, day_of_month, hour)


def make_arrow_table(name, rows):
    """Build the input table `name` as an Arrow table from dicts. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.INPUT_TABLES[name]))


def table(spark, name, *rows):
    return spark.createDataFrame(
        make_arrow_table(name, rows), schemas.INPUT_TABLES[name]
    )


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as sorted values if a single column is given."""
    rows = sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_row_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def connect_duckdb(data_dir, *extra_tables):
    """Open a DuckDB connection with views over the input tables and `extra_tables` in `data_dir`."""
    connection = duckdb.connect()
    for name in (*schemas.INPUT_TABLES, *extra_tables):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of tuples are equal as multisets, with a small float tolerance."""
    actual, expected = (
        Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=_row_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} unexpected: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session configuration within a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_repartition_count(df, *keys):
    """Return the partition count of the explicit repartition by `keys` in the analyzed plan."""
    columns_pattern = ", ".join(rf"{key}#\w+" for key in keys)
    plan = df._jdf.queryExecution().analyzed().toString()
    return int(
        re.search(rf"RepartitionByExpression \[{columns_pattern}\], (\d+)", plan)[1]
    )


def _row_sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted
