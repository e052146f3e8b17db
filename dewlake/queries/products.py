"""Queries for product ratings, prices, trends and catalog history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewlake.plans.silver import clean, load_date
from dewlake.queries.common import build_silver_view
from dewlake.reports import catalog, links, prices, products, trends
from dewlake.sources.inputs import read_bronze, read_input, read_scraped


def product_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating, review count and recommendation rate of each reviewed product."""
    return products.compute_product_ratings(build_silver_view(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated products in each category."""
    return products.get_top_products_per_category(build_silver_view(spark, data_dir))


def cheapest_high_rated_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest product rated above 4.5 in each category."""
    return products.get_cheapest_high_rated_per_category(
        build_silver_view(spark, data_dir)
    )


def listed_rating_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two product rankings using the site's listed rating instead of scraped reviews."""
    return products.rank_by_listed_rating(build_silver_view(spark, data_dir))


def top_products_per_skin_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated products per category and skin type."""
    return products.get_top_products_per_skin_type(build_silver_view(spark, data_dir))


def cheaper_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's best cheaper, higher-rated alternative in the same category."""
    return products.find_cheaper_alternatives(build_silver_view(spark, data_dir))


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by price quartile within each category."""
    return prices.compute_price_band_ratings(build_silver_view(spark, data_dir))


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brands by product range, median price, reviews, rating and recommendations."""
    return prices.build_brand_scorecard(build_silver_view(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles for each category."""
    return prices.estimate_price_quantiles(build_silver_view(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review volume and rating per category and month, with the month-over-month change."""
    return trends.compute_category_monthly_trend(build_silver_view(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by review volume growth in the 30 days up to the latest load."""
    bronze = read_bronze(spark, data_dir)
    latest_load_date = bronze.reviews.agg(F.max(load_date())).collect()[0][0]
    return trends.find_trending_products(clean(bronze), latest_load_date)


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products most often reviewed by the same reviewers."""
    return links.find_co_reviewed_products(build_silver_view(spark, data_dir))


def duplicate_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog rows that represent the same product under different URLs or names."""
    return links.group_duplicate_products(read_input(spark, data_dir, "bronze_product"))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed in each daily catalog snapshot."""
    return catalog.detect_catalog_changes(
        read_input(spark, data_dir, "scraped_products")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity intervals."""
    return catalog.build_product_price_history(
        read_input(spark, data_dir, "scraped_products")
    )


def price_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scraped review to its product's price as of the review date."""
    scraped = read_scraped(spark, data_dir)
    return catalog.join_price_as_of_review(scraped.products, scraped.reviews)


def product_category_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table linking each product to every category it was listed under."""
    return catalog.build_product_category_bridge(
        read_input(spark, data_dir, "scraped_products")
    )
