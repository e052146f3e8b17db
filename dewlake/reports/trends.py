"""Review trends and reach. Window functions run over daily or monthly aggregates, never over individual reviews."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewlake.functions.times import date_literal
from dewlake.layer import Layer
from dewlake.operators.groups import top_per_group
from dewlake.plans.gold import get_categorized_products, denormalize_reviews
from dewlake.reports.totals import avg_rating, compute_review_totals, sum_columns

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%, and are nearly exact for small counts.
HLL_LG_CONFIG_K = 14


def _filter_dated_reviews(silver: Layer) -> Layer:
    return silver._replace(
        reviews=silver.reviews.filter(F.col("review_date").isNotNull())
    )


def compute_category_monthly_trend(silver: Layer) -> DataFrame:
    """Compute monthly review count, mean rating, month-over-month count change and 3-month mean rating per category.

    Windows use calendar months: a month without reviews counts as 0 and is not skipped.
    """
    per_product = compute_review_totals(
        _filter_dated_reviews(silver),
        F.trunc("review_date", "month").alias("month_start"),
    )
    month_window = Window.partitionBy("category_id").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    previous_month = month_window.rangeBetween(-1, -1)
    trailing_3m = month_window.rangeBetween(-2, 0)
    previous_count = F.coalesce(F.sum("review_count").over(previous_month), F.lit(0))
    return (
        per_product.groupBy("category_id", "month_start")
        .agg(*sum_columns())
        .select(
            "category_id",
            "month_start",
            "review_count",
            avg_rating(),
            (F.col("review_count") - previous_count).alias("count_change"),
            (
                F.sum("rating_sum").over(trailing_3m)
                / F.sum("review_count").over(trailing_3m)
            ).alias("avg_rating_3m"),
        )
    )


def find_trending_products(
    silver: Layer, as_of: date | None, days: int = 30, k: int = 10
) -> DataFrame:
    """Return the top `k` products per category by review growth in the `days` up to `as_of` versus the prior period."""
    age_days = F.datediff(date_literal(as_of), "review_date")
    growing = (
        silver.reviews.select("product_id", age_days.alias("age"))
        .filter(F.col("age").between(0, 2 * days - 1))
        .groupBy("product_id")
        .agg(
            F.count_if(F.col("age") < days).alias("recent_count"),
            F.count_if(F.col("age") >= days).alias("previous_count"),
        )
        .withColumn("growth", F.col("recent_count") - F.col("previous_count"))
        .filter(F.col("growth") > 0)
        .join(get_categorized_products(silver), "product_id")
    )
    top_products = top_per_group(
        growing,
        ["category_id"],
        [F.desc("growth"), F.desc("recent_count"), "product_id"],
        k,
    )
    return top_products.select(
        "category_id", "place", "product_id", "recent_count", "previous_count", "growth"
    )


def estimate_category_reach(silver: Layer) -> DataFrame:
    """Estimate distinct reviewers and products per category, with a site-wide total under a null `category_id`.

    The total is the union of the per-category sketches, so reviews are scanned once. Sketches ignore empty names.
    """
    distinct_cols = {"reviewers": "reviewer_name", "products": "product_id"}
    sketches = (
        F.hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(name)
        for name, column in distinct_cols.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in distinct_cols
    )
    per_category = (
        denormalize_reviews(silver)
        .groupBy("category_id")
        .agg(F.count("*").alias("review_count"), *sketches)
    )
    return per_category.rollup("category_id").agg(
        *sum_columns("review_count"), *estimates
    )


def estimate_rolling_reviewers(silver: Layer, days: int = 30) -> DataFrame:
    """Count reviews and estimate distinct reviewers over a trailing window of `days`, per category and review date.

    Each day is sketched once and each window unions its daily sketches, so reviews are not replicated per window.
    """
    daily = (
        denormalize_reviews(_filter_dated_reviews(silver))
        .groupBy("category_id", "review_date")
        .agg(
            F.count("*").alias("reviews"),
            F.hll_sketch_agg("reviewer_name", HLL_LG_CONFIG_K).alias("reviewers"),
        )
    )
    rolling_window = (
        Window.partitionBy("category_id")
        .orderBy(F.unix_date("review_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily.select(
        "category_id",
        "review_date",
        F.sum("reviews").over(rolling_window).alias(f"reviews_{days}d"),
        F.hll_sketch_estimate(F.hll_union_agg("reviewers").over(rolling_window)).alias(
            f"reviewers_{days}d"
        ),
    )
