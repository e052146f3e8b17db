"""End-to-end pipeline runs, each starting from an empty warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewlake.functions.times import time_literal
from dewlake.layer import Layer
from dewlake.operators.joins import salted_lookup, union_by_name
from dewlake.plans import bronze, daily, gold, silver
from dewlake.queries.common import flatten_bronze_tables, temporary_database
from dewlake.sources.batches import Batches
from dewlake.sources.inputs import read_bronze, read_pages, read_scraped
from dewlake.sources.warehouse import Warehouse


def pages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three layers on the fetched pages, and return each fact row with its dimension attributes."""
    database = temporary_database()
    daily.run_daily(Warehouse.temporary(spark), read_pages(spark, data_dir), database)
    product_cols = ("product_url", "brand_name", "product_name", "price")
    review_cols = ("review_text", "rating", "thumb", "review_date")
    return gold.read_star(spark, database).select(
        "review_id", "category_name", *product_cols, *review_cols
    )


def pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every crawl, and return each stored row with its parent id resolved to a URL."""
    warehouse = Warehouse.temporary(spark)
    daily.ingest_pages(warehouse, read_pages(spark, data_dir))
    return flatten_bronze_tables(
        warehouse.layer("bronze"), bronze.issued_ids(warehouse, "product")
    ).drop("review_id")


def late_page_backfill(
    spark: SparkSession, data_dir: str, on_time_hours: int = 18
) -> DataFrame:
    """Ingest the pages fetched within `on_time_hours`, backfill the late ones, and return each review's status."""
    warehouse = Warehouse.temporary(spark)
    pages = read_pages(spark, data_dir)
    is_on_time = F.col("fetched_at") <= F.col("batch_ts") + timedelta(
        hours=on_time_hours
    )
    daily.ingest_pages(warehouse, pages.filter(is_on_time))
    first_late_id = bronze.next_review_id(warehouse)
    daily.ingest_pages(warehouse, pages.filter(~is_on_time))

    bronze_layer = warehouse.layer("bronze")
    products = bronze.issued_ids(warehouse, "product").join(
        bronze_layer.products.select("id", "price"), "id", "left"
    )
    reviews = union_by_name(
        [bronze_layer.reviews, warehouse.table("withdrawn/review").read()]
    )
    status = F.when(F.col("reason").isNotNull(), "withdrawn").when(
        F.col("id") < first_late_id, "kept"
    )
    detail_cols = ("batch_ts", "product_url", "reviewer_name", "review_text", "price")
    return (
        salted_lookup(
            reviews, products.withColumnRenamed("id", "product_id"), "product_id", "id"
        )
        .withColumn("status", status.otherwise("added"))
        .withColumnsRenamed(
            {"pos": "card_pos", "id": "review_id", "created_at": "batch_ts"}
        )
        .select("seq", "card_pos", "review_id", "status", *detail_cols)
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three silver tables, and report what was read and written."""
    warehouse = Warehouse.temporary(spark)
    source = read_bronze(spark, data_dir)
    silver.rebuild_silver(warehouse, source)
    return silver.summarize_rebuild(warehouse, source)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, rebuild gold from it, and read the star schema back by table name."""
    warehouse = Warehouse.temporary(spark)
    database = temporary_database()
    silver.store(warehouse, silver.clean(read_bronze(spark, data_dir)))
    gold.rebuild_gold(warehouse, database)
    fact_cols = (
        "review_id",
        "product_id",
        "category_id",
        "rating",
        "thumb",
        "review_date",
    )
    product_cols = ("product_name", "brand_name", "price", "product_url")
    return gold.read_star(spark, database).select(
        *fact_cols, "category_name", "category_url", *product_cols, "review_text"
    )


def daily_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted before the last batch's reviews are written, resume it, and return the counts."""
    warehouse = Warehouse.temporary(spark)
    scraped = read_scraped(spark, data_dir)
    batch_times = Batches(*scraped).times
    if batch_times:
        is_earlier_batch = F.col("batch_ts") < time_literal(batch_times[-1])
        bronze.load_scraped(
            warehouse, Layer(*(df.filter(is_earlier_batch) for df in scraped))
        )
        interrupted_load = bronze.BatchLoad(warehouse, scraped, batch_times[-1])
        interrupted_load.write(interrupted_load.prepare_catalog(), batch_times[-1])
    return bronze.load_scraped(warehouse, scraped)


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each scraped batch through all three layers, and return the fact table's change log."""
    warehouse = Warehouse.temporary(spark)
    daily.refresh_by_batch(
        warehouse, read_scraped(spark, data_dir), temporary_database()
    )
    return warehouse.table("audit/fact_changes").read()
