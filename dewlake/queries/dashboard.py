"""Queries for the dashboard's filters, KPIs and breakdowns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dewlake.queries.common import build_silver_view
from dewlake.reports import dashboard
from dewlake.reports.dashboard import ReviewFilter

# The dashboard's default filter preset.
ONLINE_BUYERS_WITH_OILY_SKIN = ReviewFilter(
    platform=("E-commerce", "Official Website"),
    skin_type=("Oily", "Combination"),
    skin_tone=("Light", "Medium"),
    undertone=("Warm", "Neutral"),
    start=date(2024, 7, 1),
    end=date(2025, 3, 15),
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    filters: ReviewFilter = ONLINE_BUYERS_WITH_OILY_SKIN,
) -> DataFrame:
    """Compute every dashboard tile for the given values of the five filters."""
    return dashboard.build_tiles(build_silver_view(spark, data_dir), filters)


def filtered_reviews(
    spark: SparkSession,
    data_dir: str,
    filters: ReviewFilter = ONLINE_BUYERS_WITH_OILY_SKIN,
) -> DataFrame:
    """Return the reviews matching the given values of the dashboard's five filters."""
    return dashboard.filter_reviews(build_silver_view(spark, data_dir), filters)


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs: counts of reviewed products, their categories, and reviews."""
    return dashboard.compute_overall_totals(build_silver_view(spark, data_dir))


def reviews_by_undertone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by undertone."""
    return dashboard.count_reviews_by(build_silver_view(spark, data_dir), "undertone")


def reviews_by_skin_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by skin tone."""
    return dashboard.count_reviews_by(build_silver_view(spark, data_dir), "skin_tone")


def reviews_by_skin_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by skin type."""
    return dashboard.count_reviews_by(build_silver_view(spark, data_dir), "skin_type")


def reviews_by_usage_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by usage period label."""
    return dashboard.count_reviews_by(
        build_silver_view(spark, data_dir), "usage_period"
    )


def reviews_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by star rating, treating a missing rating as 0."""
    return dashboard.count_reviews_by(build_silver_view(spark, data_dir), "rating")


def reviews_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by reviewer age label."""
    return dashboard.count_reviews_by(
        build_silver_view(spark, data_dir), "reviewer_age"
    )


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for every combination of the four single-select filters."""
    return dashboard.build_filter_cube(build_silver_view(spark, data_dir))
