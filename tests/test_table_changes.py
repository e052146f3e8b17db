"""Inserts, merges and deletes preserve stored rows and are idempotent."""

import pytest
from pyspark.sql import functions as F

from dewlake import schemas
from dewlake.plans import inserts, maintenance
from dewlake.queries import sql
from dewlake.sources.inputs import read_bronze, read_scraped
from dewlake.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, day, table, values


@pytest.fixture
def bronze(spark, awkward_data):
    return read_bronze(spark, awkward_data)


@pytest.fixture
def scraped(spark, awkward_data):
    return read_scraped(spark, awkward_data)


def test_replace_categories_uses_latest_batch_even_if_all_its_rows_are_rejected(
    spark, warehouse
):
    categories = [
        {"seq": 1, "batch_ts": day(1)},
        {"seq": 2, "batch_ts": day(2), "category_name": "n" * 256},
    ]
    inserts.replace_categories(
        warehouse, table(spark, "scraped_categories", *categories)
    )
    assert values(warehouse.table("bronze/category").read()) == []
    assert values(warehouse.table("history/category").read(), "id", "created_at") == [
        (1, day(1))
    ]
    assert values(warehouse.table("rejected/category").read(), "reason") == [
        "category_name too long"
    ]


def test_existing_tables_reject_reimport_and_renumbering(warehouse, bronze, scraped):
    inserts.import_bronze(warehouse, **bronze.by_kind())
    with pytest.raises(ValueError, match="already"):
        inserts.import_bronze(warehouse, review=bronze.reviews)
    with pytest.raises(ValueError, match="renumbering"):
        inserts.replace_categories(warehouse, scraped.categories)


def test_upsert_prefers_late_record_with_lower_seq_without_rewriting_files(
    spark, warehouse, bronze
):
    catalog = maintenance.catalog_history(warehouse)
    file_sets = []
    prices = []
    for seq in (5, 3, 4, 3):
        record = {
            "seq": seq,
            "batch_ts": day(1),
            "product_url": "new",
            "price": str(seq),
        }
        maintenance.upsert_catalog(
            warehouse, bronze.products, table(spark, "scraped_products", record)
        )
        file_sets.append(set(catalog.versions.read().inputFiles()))
        prices += values(catalog.read().filter("product_url = 'new'"), "price")
    assert (
        prices == ["5", "3", "3", "3"] and file_sets[0] < file_sets[1] == file_sets[3]
    )
    assert catalog.versions.read().count() == catalog.read().count() + 1


def test_history_append_completes_partially_loaded_day_without_rewriting_files(
    warehouse, bronze
):
    history = warehouse.table("history/review")
    maintenance.append_review_history(
        warehouse, bronze.reviews.filter(F.col("id") % 2 == 0)
    )
    initial_files = set(history.read().inputFiles())
    maintenance.append_review_history(warehouse, bronze.reviews)
    all_files = set(history.read().inputFiles())
    maintenance.append_review_history(warehouse, bronze.reviews)

    assert initial_files < all_files == set(history.read().inputFiles())
    assert_same_rows(
        history.read().select(*schemas.BRONZE_REVIEW.names), bronze.reviews
    )


def test_cascade_delete_is_idempotent_and_rejects_source_as_target(
    spark, warehouse, bronze
):
    maintenance.cascade_delete(bronze, "/toner-", warehouse)
    rerun_warehouse = Warehouse.temporary(spark)
    maintenance.cascade_delete(warehouse.layer("bronze"), "/toner-", rerun_warehouse)
    with pytest.raises(ValueError, match="another warehouse"):
        maintenance.cascade_delete(warehouse.layer("bronze"), "/toner-", warehouse)

    for source_df, first_run_df, rerun_df in zip(
        bronze, warehouse.layer("bronze"), rerun_warehouse.layer("bronze")
    ):
        assert (
            set()
            < set(values(first_run_df, *source_df.columns))
            < set(values(source_df))
        )
        assert_same_rows(first_run_df, rerun_df)
