"""Product rankings by rating and price within each category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.functions.reviews import UNKNOWN
from dewlake.layer import Layer
from dewlake.operators.groups import top_per_group
from dewlake.operators.joins import salted_lookup, union_by_name
from dewlake.operators.ordering import add_cumulative_totals
from dewlake.plans.gold import get_categorized_products
from dewlake.reports.totals import compute_product_stats
from dewlake.sources.scratch import materialize

DEFAULT_TOP_K = 3
HIGH_RATING_THRESHOLD = 4.5


def get_top_rated(
    product_stats: DataFrame,
    k: int = DEFAULT_TOP_K,
    within: Sequence[str] = ("category_id",),
) -> DataFrame:
    """Return the `k` top-rated products per `within` group, with their rank as `place`. Higher review counts break ties."""
    return top_per_group(
        product_stats,
        within,
        [F.desc("avg_rating"), F.desc_nulls_last("review_count"), "product_id"],
        k,
    )


def get_cheapest_above_rating(
    product_stats: DataFrame, threshold: float = HIGH_RATING_THRESHOLD
) -> DataFrame:
    """Return each category's cheapest product with a non-null price and a mean rating strictly above `threshold`."""
    candidates = product_stats.filter(
        (F.col("avg_rating") > threshold) & F.col("price").isNotNull()
    )
    return top_per_group(
        candidates, ["category_id"], ["price", F.desc("avg_rating"), "product_id"], 1
    )


def compute_product_ratings(silver: Layer) -> DataFrame:
    """Compute review count, mean rating (no stars counts as 0) and recommendation rate for each reviewed product."""
    return compute_product_stats(silver).select(
        "product_id", "category_id", "review_count", "avg_rating", "thumb_share"
    )


def get_top_products_per_category(silver: Layer, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` products per category by mean rating. A single review is enough to qualify."""
    return get_top_rated(compute_product_stats(silver), k).select(
        "category_id",
        "category_name",
        "place",
        "product_id",
        "brand_name",
        "product_name",
        "avg_rating",
        "review_count",
    )


def get_cheapest_high_rated_per_category(
    silver: Layer, threshold: float = HIGH_RATING_THRESHOLD
) -> DataFrame:
    """Return the cheapest product rated above `threshold` in each category that has one."""
    return get_cheapest_above_rating(compute_product_stats(silver), threshold).select(
        "category_id",
        "category_name",
        "product_id",
        "brand_name",
        "product_name",
        "price",
        "avg_rating",
        "review_count",
    )


def get_top_products_per_skin_type(silver: Layer, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` products per category as rated by the reviewers of each known skin type."""
    filtered_silver = silver._replace(
        reviews=silver.reviews.filter(F.col("skin_type") != UNKNOWN)
    )
    top_products = get_top_rated(
        compute_product_stats(filtered_silver, "skin_type"),
        k,
        within=("skin_type", "category_id"),
    )
    return top_products.select(
        "skin_type", "category_id", "place", "product_id", "avg_rating", "review_count"
    )


def rank_by_listed_rating(
    silver: Layer, k: int = DEFAULT_TOP_K, threshold: float = HIGH_RATING_THRESHOLD
) -> DataFrame:
    """Build both product charts from the site's listed rating, which also covers products with no collected review."""
    column_mapping = {"listed_rating": "avg_rating", "listed_reviews": "review_count"}
    product_stats = (
        get_categorized_products(silver)
        .filter(F.col("listed_rating").isNotNull())
        .withColumnsRenamed(column_mapping)
    )
    rankings = {
        "top": get_top_rated(product_stats, k),
        "cheapest": get_cheapest_above_rating(product_stats, threshold),
    }
    return (
        union_by_name(
            df.withColumn("pick", F.lit(name)) for name, df in rankings.items()
        )
        .select(
            "category_id",
            "pick",
            "place",
            "product_id",
            "avg_rating",
            "review_count",
            "price",
        )
        .withColumnsRenamed(
            {renamed: original for original, renamed in column_mapping.items()}
        )
    )


def find_cheaper_alternatives(silver: Layer) -> DataFrame:
    """For each priced and reviewed product, find the top-rated cheaper product in its category, if it is rated higher.

    To avoid pairwise comparisons, a cumulative aggregate over each category's ascending prices tracks the best product
    below each price. Products are then joined to it on category and price.
    """
    product_stats = compute_product_stats(silver).filter(F.col("price").isNotNull())
    product_stats = materialize(
        product_stats.select("product_id", "category_id", "price", "avg_rating")
    )
    sort_key = F.struct(
        (-F.col("avg_rating")).alias("rank"), "price", "product_id", "avg_rating"
    )
    best_per_price = product_stats.groupBy("category_id", "price").agg(
        F.min(sort_key).alias("best")
    )
    best_below_price = add_cumulative_totals(
        best_per_price, "category_id", "price", "best", F.min
    ).select("category_id", "price", "below")
    alternative = F.when(
        F.col("below.avg_rating") > F.col("avg_rating"), F.col("below")
    )
    return salted_lookup(
        product_stats, best_below_price, ["category_id", "price"], "product_id"
    ).select(
        *product_stats.columns,
        alternative["product_id"].alias("alternative_id"),
        alternative["price"].alias("alternative_price"),
        alternative["avg_rating"].alias("alternative_rating"),
    )
