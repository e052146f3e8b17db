"""Bronze load and maintenance queries, each run on a temporary copy of the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewlake import schemas
from dewlake.functions.reviews import REVIEW_KEY
from dewlake.operators.joins import union_by_name
from dewlake.plans import inserts, maintenance
from dewlake.plans.silver import load_date
from dewlake.reports.history import summarize_loads_by_date
from dewlake.sources.inputs import read_bronze, read_input
from dewlake.sources.warehouse import Warehouse


def _copy_bronze_to_warehouse(
    spark: SparkSession, data_dir: str, *kinds: str
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    inserts.import_bronze(
        warehouse,
        **{kind: read_input(spark, data_dir, f"bronze_{kind}") for kind in kinds},
    )
    return warehouse


def load_bronze_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the category table with each batch of links, and return the snapshot after each batch."""
    warehouse = Warehouse.temporary(spark)
    inserts.replace_categories(
        warehouse, read_input(spark, data_dir, "scraped_categories")
    )
    return warehouse.table("history/category").read()


def load_bronze_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the scraped products whose URL is not stored yet, and return the new rows."""
    warehouse = _copy_bronze_to_warehouse(spark, data_dir, "category", "product")
    inserts.insert_products(warehouse, read_input(spark, data_dir, "scraped_products"))
    return inserts.read_loaded_rows(warehouse, "product").select(
        *schemas.BRONZE_PRODUCT.names
    )


def load_bronze_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scraped reviews of existing products to the history, and return the new rows."""
    warehouse = _copy_bronze_to_warehouse(spark, data_dir, "product", "review")
    inserts.append_reviews(warehouse, read_input(spark, data_dir, "scraped_reviews"))
    return inserts.read_loaded_rows(warehouse, "review").select(
        *schemas.BRONZE_REVIEW.names
    )


def merge_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the scraped reviews that are not already in the history, and return them."""
    warehouse = _copy_bronze_to_warehouse(spark, data_dir, "product", "review")
    inserts.merge_new_reviews(warehouse, read_input(spark, data_dir, "scraped_reviews"))
    return inserts.read_loaded_rows(warehouse, "review").select(
        "seq", "batch_ts", *REVIEW_KEY
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch's prices and ratings into the catalog, and return the updated catalog."""
    warehouse = Warehouse.temporary(spark)
    existing, scraped = (
        read_input(spark, data_dir, name)
        for name in ("bronze_product", "scraped_products")
    )
    maintenance.upsert_catalog(warehouse, existing, scraped)
    return maintenance.catalog_history(warehouse).read().drop("seq")


def cascade_delete(
    spark: SparkSession, data_dir: str, url_part: str = "/products/mask/"
) -> DataFrame:
    """Cascade-delete the categories whose URL contains `url_part`, and return the remaining rows of all tables."""
    warehouse = Warehouse.temporary(spark)
    maintenance.cascade_delete(read_bronze(spark, data_dir), url_part, warehouse)
    bronze_tables = warehouse.layer("bronze").by_kind()
    remaining = union_by_name(
        df.withColumn("table_name", F.lit(kind)) for kind, df in bronze_tables.items()
    )
    return remaining.select(
        "table_name", "id", F.coalesce("category_id", "product_id").alias("parent_id")
    )


def review_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill earlier load dates, append the latest one twice to simulate a retry, and count rows per date."""
    warehouse = Warehouse.temporary(spark)
    reviews = read_input(spark, data_dir, "bronze_review")
    is_latest = (load_date() == reviews.agg(F.max(load_date())).scalar()).eqNullSafe(
        True
    )
    for batch_filter in (~is_latest, is_latest, is_latest):
        maintenance.append_review_history(warehouse, reviews.filter(batch_filter))
    return summarize_loads_by_date(warehouse.table("history/review").read())
