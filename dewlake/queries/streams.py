"""Backfills: each replays a stored table through a streaming job in micro-batches and returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from dewlake.plans.gold import get_categorized_products
from dewlake.queries.common import build_silver_view
from dewlake.sources.inputs import read_input
from dewlake.sources.warehouse import Warehouse
from dewlake.streaming import catalog, pages, reviews
from dewlake.streaming.runner import run_available_now, replay_input


def _replay_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_input(
        spark, data_dir, "crawl_pages", min_tasks=spark.sparkContext.defaultParallelism
    )


def stream_review_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the well-formed reviews as fetched pages arrive."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        spark, pages.review_cards(_replay_pages(spark, data_dir), warehouse)
    )
    return warehouse.table("live/review_cards").read()


def stream_card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product cards to their prices as listing and product pages arrive in either order."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        spark, pages.card_prices(_replay_pages(spark, data_dir), warehouse)
    )
    return warehouse.table("live/priced_cards").read()


def stream_review_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scraped reviews as they arrive: drop redeliveries, join to products and clean the fields."""
    warehouse = Warehouse.temporary(spark)
    products = read_input(spark, data_dir, "bronze_product")
    run_available_now(
        spark,
        reviews.review_intake(
            replay_input(spark, data_dir, "scraped_reviews"), products, warehouse
        ),
    )
    return warehouse.table("live/reviews").read()


def stream_fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the fact table as bronze reviews arrive."""
    warehouse = Warehouse.temporary(spark)
    products = get_categorized_products(build_silver_view(spark, data_dir))
    run_available_now(
        spark,
        reviews.fact_reviews(
            replay_input(spark, data_dir, "bronze_review"), products, warehouse
        ),
    )
    return warehouse.table("live/fact_product_review").read()


def stream_daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain review counts per day and platform as reviews arrive, often long after their review date."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        spark,
        reviews.daily_review_counts(
            replay_input(spark, data_dir, "bronze_review"), warehouse
        ),
    )
    return warehouse.swapped_table("live/daily_review_counts").read()


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each category's three top-rated products as reviews arrive."""
    warehouse = Warehouse.temporary(spark)
    products = get_categorized_products(build_silver_view(spark, data_dir))
    run_available_now(
        spark,
        reviews.top_products(
            replay_input(spark, data_dir, "bronze_review"), products, warehouse
        ),
    )
    return warehouse.swapped_table("live/top_products").read()


def stream_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews across loads, emitting each review once."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        spark,
        reviews.distinct_reviews(
            replay_input(spark, data_dir, "bronze_review"), warehouse
        ),
    )
    return warehouse.table("live/distinct_reviews").read()


def stream_latest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest row per product as scraped product records arrive out of order."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        spark,
        catalog.latest_catalog(
            replay_input(spark, data_dir, "scraped_products"), warehouse
        ),
    )
    return catalog.get_live_catalog_table(warehouse).read()
