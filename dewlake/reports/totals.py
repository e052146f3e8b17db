"""Review counts and sums per product: the base aggregate for most reports.

Reviews are pre-aggregated before the catalog join to avoid skew: even a product with a large share of all reviews
contributes only a few rows to the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewlake.layer import Layer
from dewlake.plans.gold import get_categorized_products

MEASURES = ("review_count", "rating_sum", "thumbs_up")


def aggregate_measures(reviews: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate silver reviews into `MEASURES` per group. They are integers, so their sums are exact in any order."""
    return reviews.groupBy(*group_cols).agg(
        F.count("*").alias("review_count"),
        F.sum("rating").alias("rating_sum"),
        F.sum("thumb").alias("thumbs_up"),
    )


def compute_review_totals(silver: Layer, *group_cols: Column | str) -> DataFrame:
    """Aggregate fact rows into `MEASURES` by product and the review columns `group_cols`, then join product columns."""
    return aggregate_measures(silver.reviews, "product_id", *group_cols).join(
        get_categorized_products(silver), "product_id"
    )


def sum_columns(*names: str) -> list[Column]:
    """Build sum expressions that keep their column names and coalesce null to 0. Defaults to `MEASURES`."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names or MEASURES]


def avg_rating() -> Column:
    """Return the mean rating from `MEASURES`, including zero ratings, or null if there are no reviews."""
    return F.try_divide("rating_sum", "review_count").alias("avg_rating")


def thumb_share() -> Column:
    return F.try_divide("thumbs_up", "review_count").alias("thumb_share")


def with_averages(totals: DataFrame) -> DataFrame:
    return totals.select("*", avg_rating(), thumb_share())


def compute_product_stats(silver: Layer, *group_cols: Column | str) -> DataFrame:
    """Return `compute_review_totals` with `avg_rating` and `thumb_share` added."""
    return with_averages(compute_review_totals(silver, *group_cols))
