"""Tests for the daily load: stable ids, quarantine of invalid records, failure recovery and idempotency."""

import pytest

from dewlake import schemas
from dewlake.layer import Layer
from dewlake.operators.integrity import IntegrityError
from dewlake.plans import daily, gold, inserts, silver
from dewlake.queries.common import temporary_database
from dewlake.reports.quality import preview_rejections
from dewlake.sources.inputs import read_bronze, read_pages
from dewlake.sources.tables import Table
from dewlake.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, day, table, values

LOADED_TABLES = [
    name
    for name in schemas.TABLES
    if name.startswith(("bronze/", "rejected/", "audit/loads"))
]


def make_scraped_layer(spark, days=(1, 2, 3)):
    """Build up to three daily batches. Product `gel` is missing from the second and reappears in the third."""
    categories = [
        (1, "Toner", "toner"),
        (1, "Again", "toner"),
        (1, "n" * 256, "long"),
        (1, "All", None),
    ]
    categories += [(2, "Mask", "mask"), (2, "Toner", "toner"), (3, "Toner", "toner")]
    products = [
        (1, "gel", "toner"),
        (1, "oil", "toner"),
        (1, "gel", "toner"),
        (1, "lost", "long"),
        (1, None, "toner"),
    ]
    products += [
        (2, "oil", "mask"),
        (2, None, "mask"),
        (3, "new", "toner"),
        (3, "gel", "toner"),
        (3, "oil", "mask"),
    ]
    reviews = [
        (1, "gel"),
        (1, "gel"),
        (1, None),
        (2, "gel"),
        (2, "oil"),
        (3, "gel"),
        (3, "new"),
    ]

    def make_df(table_name, rows, *columns):
        records = [
            {"seq": seq, "batch_ts": day(row[0]), **dict(zip(columns, row[1:]))}
            for seq, row in enumerate(rows)
        ]
        return table(
            spark,
            table_name,
            *(
                record
                for record in records + records[:2]
                if record["batch_ts"].day in days
            ),
        )

    return Layer(
        make_df("scraped_categories", categories, "category_name", "category_url"),
        make_df("scraped_products", products, "product_url", "category_url"),
        make_df("scraped_reviews", reviews, "product_url"),
    )


def contents(warehouse, table_names=LOADED_TABLES):
    return {name: values(warehouse.table(name).read()) for name in table_names}


def test_layer_failure_blocks_downstream_layers_and_rerun_recovers(
    spark, warehouse, small_data, monkeypatch
):
    def fail(*args):
        raise OSError("stopped")

    pages_df = read_pages(spark, small_data)
    database = temporary_database()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(silver, "store", fail)
        daily.run_daily(warehouse, pages_df, database)
    assert not warehouse.table("gold/fact_product_review").exists()

    table_names = [
        name
        for name in schemas.TABLES
        if name.startswith(("bronze/", "silver/", "gold/"))
    ]
    daily.run_daily(warehouse, pages_df, database)
    snapshot = contents(warehouse, table_names)
    assert all(snapshot.values())
    daily.run_daily(warehouse, pages_df, database)
    assert contents(warehouse, table_names) == snapshot
    assert_same_rows(
        spark.sql(f"SELECT * FROM {database}.dim_product"), snapshot["gold/dim_product"]
    )


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_silver_rejects_duplicate_or_null_ids_and_preserves_existing_rows(
    spark, warehouse, small_data, ids
):
    source = read_bronze(spark, small_data)
    silver.rebuild_silver(warehouse, source)
    invalid_df = table(spark, "bronze_review", *({"id": key} for key in ids))
    with pytest.raises(IntegrityError, match="review"):
        silver.rebuild_silver(warehouse, source._replace(reviews=invalid_df))
    assert warehouse.layer("silver").reviews.count() == source.reviews.count()


def test_silver_reports_violations_and_gold_is_overwritten(
    spark, warehouse, small_data
):
    database = temporary_database()
    silver.rebuild_silver(warehouse, read_bronze(spark, small_data))
    gold.rebuild_gold(warehouse, database)
    products = [
        {"id": 1, "product_url": "gel", "category_id": 1},
        {"id": 2, "product_url": "gel", "price": "5"},
    ]
    invalid_layer = Layer(
        table(spark, "bronze_category", {"id": 1}),
        table(spark, "bronze_product", *products),
        table(
            spark,
            "bronze_review",
            {"id": 1, "product_id": 9},
            {"id": 2, "product_id": 1, "reviewer_age": "9" * 51},
        ),
    )
    silver.rebuild_silver(warehouse, invalid_layer)
    gold.rebuild_gold(warehouse, database)
    assert values(warehouse.table("audit/silver_findings").read()) == [
        ("product", "repeated", "product_url", 1, "gel"),
        ("review", "orphan", "product_id", 1, "9"),
        ("review", "too long", "reviewer_age", 2, "51"),
    ]
    assert values(gold.read_star(spark, database), "review_id") == [2]


def test_failed_rebuild_leaves_previous_star_schema_readable(
    spark, warehouse, small_data, empty_data, monkeypatch
):
    database = temporary_database()
    original_replace = Table.replace
    silver.store(warehouse, silver.clean(read_bronze(spark, small_data)))
    gold.rebuild_gold(warehouse, database)
    previous_rows = gold.read_star(spark, database).collect()

    def replace_then_fail(self, df):
        original_replace(self, df)
        raise OSError("stopped")

    silver.store(warehouse, silver.clean(read_bronze(spark, empty_data)))
    monkeypatch.setattr(Table, "replace", replace_then_fail)
    with pytest.raises(OSError, match="stopped"):
        gold.rebuild_gold(warehouse, database)
    assert_same_rows(gold.read_star(spark, database), previous_rows)
    assert (
        warehouse.table("gold/fact_product_review").read().count()
        == len(previous_rows)
        > 0
    )


def test_incremental_update_preserves_existing_files_and_detects_changed_rows(
    spark, warehouse, awkward_data
):
    source = read_bronze(spark, awkward_data)
    database = temporary_database()
    bronze_table = warehouse.table("bronze/review")
    inserts.import_bronze(
        warehouse, category=source.categories, product=source.products
    )
    reviews_df = source.reviews.selectExpr("*", "NULL AS seq", "NULL AS pos")
    old_df = reviews_df.filter("id < 900")
    new_df = reviews_df.filter("id >= 900")
    file_sets = []
    for partition, df in (
        ("old", old_df),
        ("new", new_df),
        ("old", old_df.withColumn("review_text", old_df.reviewer_name)),
    ):
        bronze_table.part(partition).replace(df)
        silver.update_silver(warehouse)
        gold.rebuild_gold(warehouse, database, new_reviews_only=True)
        review_tables = [
            warehouse.table("silver/review"),
            warehouse.table("gold/dim_review"),
        ]
        assert (
            spark.table(f"{database}.dim_review").count() == bronze_table.read().count()
        )
        file_sets.append(
            {
                path
                for review_table in review_tables
                for path in review_table.read().inputFiles()
            }
        )

    assert file_sets[0] < file_sets[1] and file_sets[1] & file_sets[2]
    expected_silver = silver.clean(warehouse.layer("bronze"))
    assert_same_rows(review_tables[0].read(), expected_silver.reviews)
    assert_same_rows(review_tables[1].read(), gold.dim_review(expected_silver.reviews))
    assert_same_rows(
        spark.table(f"{database}.fact_product_review"),
        gold.fact_product_review(expected_silver),
    )

    bronze_table.part("again").replace(old_df.limit(1))
    with pytest.raises(IntegrityError, match="repeated ids"):
        silver.update_silver(warehouse)


def test_gold_rejects_incomplete_silver_and_table_name_conflicts(
    spark, warehouse, empty_data
):
    database = temporary_database()
    other_warehouse = Warehouse.temporary(spark)
    with pytest.raises(IntegrityError, match="missing or incomplete"):
        gold.rebuild_gold(warehouse, database)
    for target_warehouse in (warehouse, other_warehouse):
        silver.store(target_warehouse, silver.clean(read_bronze(spark, empty_data)))
    gold.rebuild_gold(warehouse, database)
    with pytest.raises(ValueError, match="already the name"):
        gold.rebuild_gold(other_warehouse, database)
