"""Price distributions by category and brand, and their relationship to ratings.

Exact quantiles are computed from product counts per price, which avoids sorting all of a group's products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.functions.catalog import brand_key
from dewlake.layer import Layer
from dewlake.operators.joins import skew_join, union_by_name
from dewlake.operators.ordering import add_cumulative_totals
from dewlake.plans.gold import get_categorized_products
from dewlake.reports.totals import (
    MEASURES,
    avg_rating,
    sum_columns,
    aggregate_measures,
    thumb_share,
)
from dewlake.sources.scratch import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _filter_priced_products(products: DataFrame) -> DataFrame:
    return products.filter(F.col("price").isNotNull())


def _aggregate_by_price(products: DataFrame, key: str) -> DataFrame:
    """Count products and sum their review measures per `key` and price."""
    return materialize(
        products.groupBy(key, "price").agg(
            F.count("*").alias("product_count"), *sum_columns()
        )
    )


def compute_price_band_ratings(silver: Layer, num_bands: int = 4) -> DataFrame:
    """Summarize products, prices and mean rating per category and price band, to show whether ratings rise with price.

    Bands (quartiles by default) use the share of the category that is strictly cheaper, so equal prices share a band.
    """
    products = _filter_priced_products(get_categorized_products(silver)).join(
        aggregate_measures(silver.reviews, "product_id"), "product_id", "left"
    )
    cumulative_totals = add_cumulative_totals(
        _aggregate_by_price(products, "category_id"),
        "category_id",
        "price",
        "product_count",
        F.sum,
    )
    band = F.expr(
        f"CAST(1 + {int(num_bands)} * coalesce(below, 0) DIV total AS INT)"
    ).alias("band")
    return (
        cumulative_totals.groupBy("category_id", band)
        .agg(
            *sum_columns("product_count", *MEASURES),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .select(
            "category_id",
            "band",
            "product_count",
            "min_price",
            "max_price",
            "review_count",
            avg_rating(),
        )
    )


def build_brand_scorecard(silver: Layer) -> DataFrame:
    """Compute product count, exact median price, review count, mean rating and recommendation rate per brand.

    Product count and median price cover all products; review metrics cover only those with a known category.
    """
    known_categories = silver.categories.select(
        F.col("id").alias("category_id"), F.lit(True).alias("shelved")
    )
    products = (
        skew_join(
            silver.products.withColumnRenamed("id", "product_id"),
            known_categories,
            "category_id",
            how="left",
        )
        .join(aggregate_measures(silver.reviews, "product_id"), "product_id", "left")
        .select(
            brand_key(F.col("brand_name")).alias("brand"),
            "price",
            *(F.when(F.col("shelved"), F.col(name)).alias(name) for name in MEASURES),
        )
    )
    totals_by_price = _aggregate_by_price(products, "brand")
    cumulative_totals = add_cumulative_totals(
        _filter_priced_products(totals_by_price),
        "brand",
        "price",
        "product_count",
        F.sum,
    )
    cumulative_count = F.coalesce("below", F.lit(0)) + F.col("product_count")
    lower_median = F.min(F.when(2 * cumulative_count >= F.col("total"), F.col("price")))
    upper_median = F.min(F.when(2 * cumulative_count > F.col("total"), F.col("price")))
    return (
        union_by_name(
            [cumulative_totals, totals_by_price.filter(F.col("price").isNull())]
        )
        .groupBy("brand")
        .agg(
            *sum_columns("product_count", *MEASURES),
            ((lower_median + upper_median) / 2).alias("median_price"),
        )
        .select(
            "brand",
            "product_count",
            "median_price",
            "review_count",
            avg_rating(),
            thumb_share(),
        )
    )


def estimate_price_quantiles(silver: Layer, accuracy: int = 1000) -> DataFrame:
    """Estimate `QUANTILES` of each category's prices from mergeable sketches, within a rank error of `1 / accuracy`."""
    estimates = F.percentile_approx("price", list(QUANTILES.values()), accuracy)
    return (
        _filter_priced_products(get_categorized_products(silver))
        .groupBy("category_id")
        .agg(
            F.count("*").alias("product_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
