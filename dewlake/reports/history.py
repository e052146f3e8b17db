"""Reports on the raw review history, in which a review is stored again each day that it is still on its page."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewlake.functions.reviews import (
    REVIEW_KEY,
    review_key_columns,
    parse_skin_profile,
    valid_rating,
)
from dewlake.operators.ordering import with_previous_row
from dewlake.plans.silver import review_date


def has_reviewer() -> Column:
    """Check that a review has a reviewer name. Closed accounts have none, and must not be grouped as one reviewer."""
    return F.col("reviewer_name") != ""


def distinct_reviews(bronze_reviews: DataFrame) -> DataFrame:
    """Return one row per review, with its lowest id, number of copies, and first and last load times."""
    return (
        bronze_reviews.groupBy(*REVIEW_KEY)
        .agg(
            F.min("id").alias("review_id"),
            F.min(review_date()).alias("review_date"),
            F.count("*").alias("copies"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
        .select(
            "review_id", *REVIEW_KEY, "review_date", "copies", "first_seen", "last_seen"
        )
    )


def _deduplicate_by_text_hash(
    bronze_reviews: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate like `distinct_reviews`, but shuffle only the text's hash, for reports that omit the text."""
    min_review_date = F.min(review_date()).alias("review_date")
    return bronze_reviews.groupBy(*review_key_columns()).agg(
        min_review_date, F.count("*").alias("copies"), *extra_aggs
    )


def summarize_loads_by_date(history: DataFrame) -> DataFrame:
    """Size and id range of each load date in `history/review`."""
    return history.groupBy("load_date").agg(
        F.count("*").alias("review_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def find_review_revisions(bronze_reviews: DataFrame) -> DataFrame:
    """Return each load in which a reviewer's rating or text for a product differs from the previous load."""
    valid_reviews = bronze_reviews.filter(
        has_reviewer()
        & F.col("product_id").isNotNull()
        & F.col("created_at").isNotNull()
    )
    with_previous = with_previous_row(
        valid_reviews.select("id", "created_at", *review_key_columns()),
        ["product_id", "reviewer_name"],
        ["created_at", "id"],
    )
    text_changed = ~F.col("text_digest").eqNullSafe(F.col("previous.text_digest"))
    rating_changed = ~F.col("rating").eqNullSafe(F.col("previous.rating"))
    return with_previous.filter(
        F.col("previous").isNotNull() & (text_changed | rating_changed)
    ).select(
        F.col("id").alias("review_id"),
        F.col("previous.id").alias("previous_id"),
        "product_id",
        "reviewer_name",
        F.col("created_at").alias("changed_at"),
        F.col("previous.rating").alias("old_rating"),
        F.col("rating").alias("new_rating"),
        text_changed.alias("text_changed"),
    )


def compare_listed_and_collected(
    silver_products: DataFrame, bronze_reviews: DataFrame
) -> DataFrame:
    """Compare each product's collected review count and mean rating with those listed on the site.

    Means are flagged when they are more than half a star apart. The comparison uses sums to avoid rounding errors.
    """
    rating = valid_rating(F.col("rating"))
    collected = (
        _deduplicate_by_text_hash(bronze_reviews)
        .groupBy("product_id")
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("collected"),
            F.sum(rating).alias("stars"),
            F.count(rating).alias("rated"),
        )
    )
    listed = silver_products.select("id", "rating", "reviews").toDF(
        "product_id", "listed_rating", "listed_reviews"
    )
    rating_sum_diff = F.abs(F.col("stars") - F.col("listed_rating") * F.col("rated"))
    return (
        listed.join(collected, "product_id", "left")
        .fillna(0, ["stored_rows", "collected"])
        .select(
            *listed.columns,
            "stored_rows",
            "collected",
            F.try_divide("stars", "rated").alias("collected_rating"),
            F.try_divide("collected", "listed_reviews").alias("coverage"),
            (2 * rating_sum_diff > F.col("rated")).alias("rating_differs"),
        )
    )


def summarize_reviewers(bronze_reviews: DataFrame) -> DataFrame:
    """Build the reviewer dimension: each account's distinct review count, mean rating and latest loaded profile."""
    latest_profile = F.max(
        F.struct("created_at", "id", "reviewer_age", "reviewer_description")
    ).alias("latest")
    activity_aggs = {
        "review_count": F.count("*"),
        "product_count": F.count_distinct("product_id"),
        "avg_rating": F.avg(valid_rating(F.col("rating"))),
        "first_review": F.min("review_date"),
        "last_review": F.max("review_date"),
    }
    return (
        _deduplicate_by_text_hash(bronze_reviews.filter(has_reviewer()), latest_profile)
        .groupBy("reviewer_name")
        .agg(
            *(expr.alias(name) for name, expr in activity_aggs.items()),
            F.max("latest").alias("latest"),
        )
        .withColumns(parse_skin_profile(F.col("latest.reviewer_description")))
        .select(
            "reviewer_name",
            *activity_aggs,
            "latest.reviewer_age",
            "skin_type",
            "skin_tone",
            "undertone",
        )
    )


def detect_review_bursts(
    bronze_reviews: DataFrame, min_reviews: int = 5, prior_days: int = 28
) -> DataFrame:
    """Find days when a product got at least `min_reviews` reviews, and more than in the previous `prior_days` combined."""
    daily_counts = (
        _deduplicate_by_text_hash(bronze_reviews)
        .dropna(subset=["product_id", "review_date"])
        .groupBy("product_id", "review_date")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(F.col("rating") == 5).alias("five_stars"),
        )
    )
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("review_date"))
        .rangeBetween(-prior_days, -1)
    )
    return daily_counts.select(
        "product_id",
        "review_date",
        "review_count",
        F.coalesce(F.sum("review_count").over(lookback_window), F.lit(0)).alias(
            "prior_count"
        ),
        (F.col("five_stars") / F.col("review_count")).alias("five_star_share"),
    ).filter(
        (F.col("review_count") >= min_reviews)
        & (F.col("review_count") > F.col("prior_count"))
    )
