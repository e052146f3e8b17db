"""Helpers for running jobs against a directory of input tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewlake.layer import Layer
from dewlake.operators.joins import salted_lookup, union_by_name
from dewlake.plans.silver import clean
from dewlake.sources.inputs import read_bronze
from dewlake.sources.warehouse import Warehouse


def build_silver_view(spark: SparkSession, data_dir: str) -> Layer:
    """Build the silver layer as a lazy view of the bronze tables in `data_dir`."""
    return clean(read_bronze(spark, data_dir))


def overwrite_and_read(table_name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table in a temporary warehouse with `df` and read it back."""
    table = Warehouse.temporary(df.sparkSession).table(table_name)
    table.replace(df)
    return table.read()


def flatten_bronze_tables(bronze: Layer, product_ids: DataFrame) -> DataFrame:
    """Union the bronze tables into one DataFrame, resolving each row's parent id to its URL."""

    def with_parent_url(
        df: DataFrame, parent_kind: str, parent_df: DataFrame
    ) -> DataFrame:
        parent_urls = parent_df.select("id", f"{parent_kind}_url").toDF(
            f"{parent_kind}_id", "parent_url"
        )
        return salted_lookup(df, parent_urls, f"{parent_kind}_id", "id", how="left")

    table_specs = {
        "category": (
            bronze.categories,
            {"category_name": "name", "category_url": "url"},
        ),
        "product": (
            with_parent_url(bronze.products, "category", bronze.categories),
            {"product_name": "name", "price": "detail", "product_url": "url"},
        ),
        "review": (
            with_parent_url(bronze.reviews, "product", product_ids),
            {"id": "review_id", "reviewer_name": "name", "review_text": "detail"},
        ),
    }
    combined = union_by_name(
        df.withColumnsRenamed(renames).withColumn("table_name", F.lit(kind))
        for kind, (df, renames) in table_specs.items()
    )
    return combined.select(
        "table_name", "review_id", "name", "detail", "url", "parent_url", "created_at"
    )


def temporary_database() -> str:
    """Return a unique database name for a temporary warehouse's gold tables, to avoid overwriting real ones."""
    return f"gold_{uuid.uuid4().hex}"
