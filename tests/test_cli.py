"""End-to-end tests for the CLI commands."""

import shutil

import pytest

from dewlake import cli
from dewlake.plans.inserts import read_loaded_rows
from dewlake.queries import all_queries, sql
from dewlake.queries.common import temporary_database
from dewlake.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, connect_duckdb, values


def run_reference_sql(data_dir, query_name):
    return connect_duckdb(data_dir).sql(sql.build_statement(query_name)).fetchall()


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_reviews_are_added_and_categories_pruned(spark, small_data, warehouse):
    warehouse_args = ["--warehouse", warehouse.root]
    pruned_warehouse = Warehouse.temporary(spark)
    cli.main(["import", "--data", small_data, *warehouse_args])
    cli.main(
        ["prune", "/products/mask/", "--target", pruned_warehouse.root, *warehouse_args]
    )
    cli.main(["add", "reviews", "--data", small_data, *warehouse_args])
    assert sum(df.count() for df in pruned_warehouse.layer("bronze")) == len(
        run_reference_sql(small_data, "cascade_delete")
    )
    assert read_loaded_rows(warehouse, "review").count() == len(
        run_reference_sql(small_data, "load_bronze_review")
    )


def test_daily_command_populates_empty_warehouse(small_data, warehouse):
    cli.main(
        [
            "daily",
            "--data",
            small_data,
            "--warehouse",
            warehouse.root,
            "--database",
            temporary_database(),
        ]
    )
    assert values(warehouse.table("gold/fact_product_review").read())


def test_database_command_requires_configured_connection(spark):
    with pytest.raises(SystemExit, match="no database is configured"):
        cli.main(["database", "review", "bronze.review", "silver.review"])
