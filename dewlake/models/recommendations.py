"""Product recommendations by item-based collaborative filtering on review history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.functions.times import time_literal
from dewlake.operators.groups import top_per_group
from dewlake.operators.joins import salted_lookup, union_by_name
from dewlake.operators.neighbours import nearest_neighbours
from dewlake.operators.ordering import add_row_numbers
from dewlake.reports.history import has_reviewer
from dewlake.session import repartition_by_workload
from dewlake.sources.scratch import materialize

# Pseudocount added to each product's reviewer count, to shrink similarities based on few reviews.
SMOOTHING = 5
# Similarities are summed as fixed-point integers, so that summation order never affects tie-breaking.
_FIXED_POINT_SCALE = 1_000_000
_RANKS_PER_ROW = 4096


def _get_interactions_before(
    silver_products: DataFrame, bronze_reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Return distinct pairs of reviewer (`user`) and known product (`item`) first loaded (`since`) before `cutoff`."""
    history = bronze_reviews.filter(
        has_reviewer() & (F.col("created_at") < time_literal(cutoff))
    )
    history = history.select("reviewer_name", "product_id", "created_at").toDF(
        "user", "item", "since"
    )
    interactions = history.groupBy("user", "item").agg(F.min("since").alias("since"))
    known_items = silver_products.select(F.col("id").alias("item"))
    return salted_lookup(
        interactions, known_items, "item", "user", how="left_semi", hot_in=history
    )


def product_recommendations(
    silver_products: DataFrame,
    bronze_reviews: DataFrame,
    cutoff: date,
    k: int = 10,
    num_neighbours: int = 20,
) -> DataFrame:
    """Recommend the top `k` products that each reviewer has not reviewed, using the loads before `cutoff`.

    This is an item-based nearest-neighbour model. A candidate's score is the share of all reviewers who reviewed it,
    plus a similarity for each of the reviewer's products that has it among its `num_neighbours` nearest neighbours: the
    smoothed share of that product's reviewers who also reviewed the candidate. Neighbours are exact, over all products
    and reviewers. The top `k` are exact without scoring every product: one that is not a neighbour scores on popularity
    alone, so only the `k + n` most popular can qualify for a reviewer who has reviewed `n` products.
    """
    interactions = materialize(
        _get_interactions_before(silver_products, bronze_reviews, cutoff)
    )
    user_counts = interactions.groupBy("user").agg(F.count("*").alias("products"))
    item_counts = interactions.groupBy("item").agg(F.count("*").alias("audience"))
    popularity_ranking = add_row_numbers(
        item_counts, [F.desc("audience"), "item"], "rank"
    )

    similarity = F.floor(
        _FIXED_POINT_SCALE * F.col("shared") / (F.col("size") + SMOOTHING)
    ).alias("evidence")
    neighbours = nearest_neighbours(interactions, num_neighbours).select(
        "item", "other", "other_size", similarity
    )
    similar_items = salted_lookup(interactions, neighbours, "item", "user").select(
        "user", "other", "other_size", "evidence"
    )
    ranks = _explode_ranks(user_counts.withColumn("depth", F.col("products") + k))
    candidate_dfs = [
        similar_items.toDF("user", "item", "audience", "evidence"),
        salted_lookup(ranks, popularity_ranking, "rank", "user").drop("rank"),
        interactions.withColumn("had", F.lit(True)),
    ]
    # Shuffle before aggregating: few candidates repeat, so map-side aggregation would only hold them all in memory.
    num_users, num_interactions = user_counts.agg(
        F.count("*"), F.coalesce(F.sum("products"), F.lit(0))
    ).first()
    candidates = repartition_by_workload(
        union_by_name(candidate_dfs),
        num_interactions * (num_neighbours + 2) + num_users * k,
        "user",
        "item",
    )
    aggregated = candidates.groupBy("user", "item").agg(
        F.coalesce(F.sum("evidence"), F.lit(0)).alias("evidence"),
        F.max("audience").alias("audience"),
        F.count("had").alias("had"),
    )
    score = F.col("evidence") / _FIXED_POINT_SCALE + F.col("audience") / num_users
    scored = aggregated.filter(F.col("had") == 0).withColumn("score", score)
    top_k = top_per_group(scored, ["user"], [F.desc("score"), "item"], k)
    return top_k.select("user", "place", "item", "score").toDF(
        "reviewer_name", "place", "product_id", "score"
    )


def _explode_ranks(users: DataFrame) -> DataFrame:
    """Generate one row per user and `rank` from 1 to `depth`, in chunks so that a large depth spreads across tasks."""
    chunks = users.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW)))
    )
    last_rank = F.least("depth", F.col("first") + _RANKS_PER_ROW - 1)
    return chunks.repartition("user", "first").select(
        "user", F.explode(F.sequence("first", last_rank)).alias("rank")
    )
