"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from dewlake.plans.silver import clean
from dewlake.reports import quality
from dewlake.sources.inputs import read_bronze, read_input, read_scraped


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze ids and URLs that violate a uniqueness constraint."""
    return quality.check_unique_keys(read_bronze(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned products and reviews, before and after cleaning."""
    bronze = read_bronze(spark, data_dir)
    return quality.check_foreign_keys({"bronze": bronze, "silver": clean(bronze)})


def check_string_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped and stored values that exceed their column's length limit."""
    return quality.check_string_lengths(
        read_scraped(spark, data_dir), read_bronze(spark, data_dir)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each day's reviews reach the fact table, and why the rest are dropped."""
    bronze = read_bronze(spark, data_dir)
    return quality.reconcile_layers(bronze, clean(bronze))


def load_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each cleaning rule fell back to its default in each daily load."""
    return quality.profile_load_quality(read_input(spark, data_dir, "bronze_review"))


def unmapped_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores that match no platform rule, with their frequency."""
    return quality.find_unmapped_purchase_points(
        read_input(spark, data_dir, "bronze_review")
    )


def unreadable_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patterns of unparseable price, rating, count and date strings, with their frequency."""
    return quality.profile_unparseable_values(read_bronze(spark, data_dir))


def dropped_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the categories and products dropped as duplicates, the rows retained instead, and the resulting orphans."""
    return quality.find_dropped_duplicates(read_bronze(spark, data_dir))


def rejection_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped records that the daily load would reject, by batch and reason."""
    return quality.preview_rejections(read_scraped(spark, data_dir))
