"""Terms that are more common in negative reviews than in positive ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.functions.reviews import rating_polarity
from dewlake.functions.text import words
from dewlake.layer import Layer
from dewlake.operators.groups import top_per_group
from dewlake.operators.joins import skew_join
from dewlake.plans.gold import denormalize_reviews
from dewlake.sources.scratch import materialize

# Sentinel appended to every review to count the reviews in the same pass. No word is empty, so it cannot collide.
_ALL_REVIEWS_TERM = ""


def find_complaint_terms(silver: Layer, k: int = 10) -> DataFrame:
    """Return the top `k` terms per category by how far their share of 1-2 star reviews exceeds that of 4-5 star ones.

    Terms are ranked on cross-multiplied counts, so rounding never affects the ranking.
    """
    terms = F.array_append(
        F.array_distinct(words(F.col("review_text"))), _ALL_REVIEWS_TERM
    )
    counts = materialize(
        denormalize_reviews(silver)
        .withColumn("high", rating_polarity(F.col("rating")))
        .filter(F.col("high").isNotNull())
        .select("category_id", "high", F.explode(terms).alias("term"))
        .groupBy("category_id", "term")
        .agg(
            F.sum(1 - F.col("high")).alias("low_count"),
            F.sum("high").alias("high_count"),
        )
    )
    totals = counts.filter(
        (F.col("term") == _ALL_REVIEWS_TERM) & (F.least("low_count", "high_count") > 0)
    ).select(
        "category_id",
        F.col("low_count").alias("lows"),
        F.col("high_count").alias("highs"),
    )
    low, high, lows, highs = (
        F.col(c).cast("decimal(18,0)")
        for c in ("low_count", "high_count", "lows", "highs")
    )
    scored_terms = skew_join(counts, totals, "category_id").withColumn(
        "lead", low * highs - high * lows
    )
    top_terms = top_per_group(
        scored_terms.filter(F.col("lead") > 0),
        ["category_id"],
        [F.desc("lead"), "term"],
        k,
    )
    gap = F.col("low_count") / F.col("lows") - F.col("high_count") / F.col("highs")
    return top_terms.select(
        "category_id", "place", "term", "low_count", "high_count", gap.alias("gap")
    )
