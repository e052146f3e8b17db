"""Queries for individual silver and gold tables and individual cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewlake.functions.reviews import clean_description, parse_skin_profile
from dewlake.plans import gold, silver
from dewlake.queries.common import overwrite_and_read, build_silver_view
from dewlake.sources.inputs import read_input


def silver_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver categories: derive missing names from the URL and deduplicate."""
    return overwrite_and_read(
        "silver/category",
        silver.clean_categories(read_input(spark, data_dir, "bronze_category")),
    )


def silver_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver products: fill missing names, deduplicate, and cast price, rating and review count to numbers."""
    return overwrite_and_read(
        "silver/product",
        silver.clean_products(read_input(spark, data_dir, "bronze_product")),
    )


def silver_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver reviews, applying all cleaning rules without dropping any rows."""
    return overwrite_and_read(
        "silver/review",
        silver.clean_reviews(read_input(spark, data_dir, "bronze_review")),
    )


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold category dimension."""
    categories = silver.clean_categories(read_input(spark, data_dir, "bronze_category"))
    return overwrite_and_read("gold/dim_category", gold.build_dim_category(categories))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold product dimension."""
    products = silver.clean_products(read_input(spark, data_dir, "bronze_product"))
    return overwrite_and_read("gold/dim_product", gold.dim_product(products))


def dim_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold review dimension."""
    reviews = silver.clean_reviews(read_input(spark, data_dir, "bronze_review"))
    return overwrite_and_read("gold/dim_review", gold.dim_review(reviews))


def fact_product_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold fact table, which links each review to its product and category."""
    return overwrite_and_read(
        "gold/fact_product_review",
        gold.fact_product_review(build_silver_view(spark, data_dir)),
    )


def review_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per fact row, including the reviewer attributes not stored in gold."""
    return gold.build_review_mart(build_silver_view(spark, data_dir))


def reviewer_skin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's cleaned reviewer description and the skin type, skin tone and undertone parsed from it."""
    description = clean_description(F.col("reviewer_description")).alias("description")
    descriptions_df = read_input(spark, data_dir, "bronze_review").select(
        "id", description
    )
    return descriptions_df.withColumns(parse_skin_profile(F.col("description")))


def purchase_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's normalized store name and that store's sales platform."""
    return silver.clean_reviews(read_input(spark, data_dir, "bronze_review")).select(
        "id", "purchase_point", "platform"
    )


def resolve_review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw date text and the date it resolves to as of the load date."""
    reviews = read_input(spark, data_dir, "bronze_review")
    return reviews.select(
        "id",
        F.col("review_date").alias("date_text"),
        silver.review_date().alias("review_date"),
    )
