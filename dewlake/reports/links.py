"""Reports that link products or accounts by shared reviewers, copied texts, or matching normalized URLs and names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.functions.catalog import normalize_name, url_key
from dewlake.functions.text import digest
from dewlake.layer import Layer
from dewlake.operators.components import connected_components, build_edges_by_key
from dewlake.operators.joins import union_by_name
from dewlake.operators.neighbours import nearest_neighbours
from dewlake.plans.gold import denormalize_reviews
from dewlake.reports.history import has_reviewer
from dewlake.sources.scratch import materialize


def find_co_reviewed_products(silver: Layer, k: int = 5) -> DataFrame:
    """Return each product's `k` most similar products by reviewer overlap, requiring at least two shared reviewers."""
    interactions = (
        denormalize_reviews(silver)
        .filter(has_reviewer())
        .select("reviewer_name", "product_id")
        .distinct()
    )
    neighbours = nearest_neighbours(
        materialize(interactions.toDF("user", "item")), k
    ).drop("size", "other_size")
    return neighbours.toDF(
        "product_id", "place", "other_id", "shared_reviewers", "similarity"
    )


def find_copied_review_rings(
    bronze_reviews: DataFrame, min_length: int = 100
) -> DataFrame:
    """Find review rings: connected components of accounts linked by identical long review texts.

    Texts under `min_length` characters are ignored because they too often match by chance.
    """
    long_reviews = bronze_reviews.filter(
        has_reviewer() & (F.length("review_text") >= min_length)
    )
    text_hashes = materialize(
        long_reviews.select(
            "reviewer_name", digest(F.col("review_text")).alias("text")
        ).distinct()
    )
    rings = connected_components(
        build_edges_by_key(text_hashes, "reviewer_name", "text")
    )
    return rings.toDF("reviewer_name", "ring_name", "ring_size")


def group_duplicate_products(bronze_products: DataFrame) -> DataFrame:
    """Group duplicate products into connected components, matching on normalized URL or normalized brand and name."""
    match_keys = bronze_products.select(
        "id",
        url_key(F.col("product_url")).alias("url"),
        normalize_name(F.col("brand_name")).alias("brand"),
        normalize_name(F.col("product_name")).alias("name"),
    )
    groups = connected_components(
        union_by_name(
            [
                build_edges_by_key(match_keys, "id", "url"),
                build_edges_by_key(match_keys, "id", "brand", "name"),
            ]
        )
    )
    return bronze_products.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("product_id"),
        F.coalesce("component", "id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
