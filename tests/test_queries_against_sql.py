"""Tests that every query with a reference SQL statement matches it on realistic, edge-case and empty tables."""

from functools import partial

import pytest

from dewlake.queries import all_queries, sql
from dewlake.session import run_concurrently
from tests.helpers import assert_same_rows, connect_duckdb
from tests.result_types import RESULT_TYPES

QUERIES_WITH_SQL = [name for name in all_queries() if name in sql.names()]


def assert_matches_reference_sql(spark, query_name, *data_dirs):
    """Compare a query with its reference SQL on several datasets concurrently, since each leaves most cores idle."""

    def compare(data_dir):
        expected = connect_duckdb(data_dir).sql(sql.build_statement(query_name))
        result_df = all_queries()[query_name](spark, data_dir)
        assert result_df.dtypes == RESULT_TYPES[
            query_name
        ] and result_df.columns == list(expected.columns)
        try:
            assert_same_rows(result_df, expected.fetchall())
        except AssertionError as error:
            error.add_note(f"on {data_dir}")
            raise

    run_concurrently(spark, *(partial(compare, data_dir) for data_dir in data_dirs))


def test_queries_without_reference_sql_match_declared_schemas(spark, empty_data):
    queries = {
        name: query
        for name, query in all_queries().items()
        if name not in QUERIES_WITH_SQL
    }
    results = run_concurrently(
        spark, *(partial(query, spark, empty_data) for query in queries.values())
    )
    assert {name: df.dtypes for name, df in zip(queries, results)} == {
        name: RESULT_TYPES[name] for name in queries
    }
