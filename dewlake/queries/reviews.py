"""Review and reviewer queries."""

from pyspark.sql import DataFrame, SparkSession

from dewlake.plans.silver import clean_products
from dewlake.queries.common import build_silver_view
from dewlake.reports import history, links, terms, trends
from dewlake.sources.inputs import read_input


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review, removing the duplicates created by daily re-scraping."""
    return history.distinct_reviews(read_input(spark, data_dir, "bronze_review"))


def review_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads in which a reviewer's rating or text for a product changed."""
    return history.find_review_revisions(read_input(spark, data_dir, "bronze_review"))


def listed_versus_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's collected review count and mean rating with those listed on the site."""
    products = clean_products(read_input(spark, data_dir, "bronze_product"))
    return history.compare_listed_and_collected(
        products, read_input(spark, data_dir, "bronze_review")
    )


def reviewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's activity, mean rating and latest skin profile."""
    return history.summarize_reviewers(read_input(spark, data_dir, "bronze_review"))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a product's review count spiked, which may indicate a paid campaign."""
    return history.detect_review_bursts(read_input(spark, data_dir, "bronze_review"))


def copied_review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by identical long review texts."""
    return links.find_copied_review_rings(read_input(spark, data_dir, "bronze_review"))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms that best distinguish negative from positive reviews in each category."""
    return terms.find_complaint_terms(build_silver_view(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer and product counts per category and for the whole site."""
    return trends.estimate_category_reach(build_silver_view(spark, data_dir))


def approx_rolling_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's active reviewers over a rolling 30-day window."""
    return trends.estimate_rolling_reviewers(build_silver_view(spark, data_dir))
