"""Queries that fit a model and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dewlake.models import classifiers, ratings, recommendations, segments, topics
from dewlake.plans.silver import clean_products
from dewlake.queries.common import build_silver_view
from dewlake.sources.inputs import read_input

# Models are trained on loads before this date; later loads are held out for evaluation.
TRAINING_CUTOFF = date(2025, 3, 10)


def reviewer_adjusted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product ratings adjusted for reviewer bias and low review counts."""
    return ratings.reviewer_adjusted_rating(build_silver_view(spark, data_dir))


def review_sentiment(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Score the text sentiment of newer reviews with a model trained on the star ratings of older ones."""
    return classifiers.review_sentiment(
        read_input(spark, data_dir, "bronze_review"), cutoff
    )


def missing_thumb_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a reviewer recommends the product, for newer reviews and those missing a thumb."""
    return classifiers.missing_thumb_prediction(
        read_input(spark, data_dir, "bronze_review"), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten products to each reviewer, excluding those they have already reviewed."""
    products = clean_products(read_input(spark, data_dir, "bronze_product"))
    return recommendations.product_recommendations(
        products, read_input(spark, data_dir, "bronze_review"), cutoff
    )


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five market segments by price, rating, popularity and recommendations."""
    return segments.product_segments(build_silver_view(spark, data_dir))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract review topics and each category's topic distribution."""
    return topics.review_topics(build_silver_view(spark, data_dir))
