"""Exact top-k nearest neighbours per item, by Jaccard similarity of the items' user sets.

Generating every item pair per user is quadratic in the heaviest user's item count, so users are split into two groups.
A *light* user has at most `heavy_threshold` items, so their pairs grow linearly with the data. The items of *heavy*
users are never expanded into all pairs; four properties keep the result exact:

1. Items with the same set of heavy users form an equivalence *class*. Considering heavy users only, class members
   differ only in size (user count), and smaller means more similar, so only the `k + 1` smallest members of a class
   can reach the top k that way.
2. Among candidates that share the same number of heavy users with a class, only the `k + 1` smallest can qualify.
3. The intersection of two classes is a subset of each one's users. A *narrow* class, with few heavy users, therefore
   enumerates its subsets and needs only the `k + 1` smallest classes per subset. This cost is independent of the
   number of classes.
4. Two sets that share two users also share one that is not the first set's heaviest (prefix filtering; Chaudhuri et
   al., 2006). A *wide* class, with too many subsets to enumerate, joins to other classes on those users, so a single
   very large account generates no pairs.

Every pruned candidate is outranked by `k` retained ones, and the overlap of each retained pair is then counted exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewlake.operators.groups import top_per_group
from dewlake.operators.joins import skew_join, get_shuffle_partitions, union_by_name
from dewlake.session import repartition_by_workload
from dewlake.sources.scratch import materialize

MIN_SHARED_USERS = 2
_MAX_LISTED_USERS = 16
_OTHER_ITEM_COLUMNS = (
    "b.class AS other_class",
    "b.item AS other",
    "b.size AS other_size",
)


def nearest_neighbours(
    pairs: DataFrame, k: int, heavy_threshold: int = 128
) -> DataFrame:
    """Return each item's `k` most similar items among those sharing at least two users with it.

    `pairs` must contain distinct (`user`, `item`) rows. It is read several times, so materialize it first.

    Returns `item`, `place` (rank), `other`, `shared`, `similarity`, and the two items' user counts as `size` and
    `other_size`. Ties are broken by more shared users, then by lower `other`. `heavy_threshold` only affects
    performance, never the result.
    """
    sizes = (
        pairs.groupBy("item")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= MIN_SHARED_USERS)
    )
    edges = pairs.select("user", "item").filter(
        F.col("user").isNotNull() & F.col("item").isNotNull()
    )
    baskets = materialize(_build_baskets(edges, heavy_threshold))
    light_users = baskets.filter(F.col("load") <= heavy_threshold)
    heavy_users = baskets.filter(F.col("load") > heavy_threshold)

    light_users = repartition_by_workload(
        light_users,
        light_users.agg(F.sum(F.col("load") * F.col("load"))).first()[0] or 0,
        "user",
    )
    basket_items = light_users.select(F.explode("items").alias("item"), "items")
    cooccurrences = basket_items.select(
        "item", F.explode("items").alias("other"), F.lit(1).alias("shared")
    )
    if heavy_users.isEmpty():
        overlaps = _sum_shared(cooccurrences)
    else:
        heavy_edges = _get_heavy_user_edges(edges, heavy_users, sizes)
        heavy_sets = _summarize_heavy_user_sets(heavy_edges)
        candidates = materialize(
            _sum_shared(
                union_by_name(
                    [
                        cooccurrences,
                        _get_heavy_only_candidates(heavy_edges, heavy_sets, k),
                    ]
                )
            )
        )
        overlaps = _sum_shared(
            union_by_name(
                [
                    candidates,
                    _find_shared_heavy_users(candidates, heavy_edges, heavy_sets),
                ]
            )
        )

    directed = _symmetrize_pairs(
        overlaps.filter(F.col("shared") >= MIN_SHARED_USERS), sizes
    )
    union_size = F.col("size") + F.col("other_size") - F.col("shared")
    scored = directed.withColumn("similarity", F.col("shared") / union_size)
    top_k = top_per_group(
        scored, ["item"], [F.desc("similarity"), F.desc("shared"), "other"], k
    )
    return top_k.select(
        "item", "place", "other", "shared", "similarity", "size", "other_size"
    )


def _build_baskets(edges: DataFrame, heavy_threshold: int) -> DataFrame:
    """Collect `items` and their count, `load`, for each user with more than one item.

    Baskets are capped at `heavy_threshold + 1` items, which is enough to identify a heavy user.
    `_get_heavy_user_edges` retrieves those users' items without the cap.
    """
    capped_edges = top_per_group(edges, ["user"], ["item"], heavy_threshold + 1)
    baskets = capped_edges.groupBy("user").agg(
        F.collect_list("item").alias("items"), F.count("*").alias("load")
    )
    return baskets.filter(F.col("load") > 1)


def _get_heavy_user_edges(
    edges: DataFrame, heavy_users: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return heavy users' edges, with each item's `size` and each user's uncapped item count as `load`."""
    heavy_edges = skew_join(
        edges, materialize(heavy_users.select("user")), "user", how="left_semi"
    )
    item_counts = heavy_edges.groupBy("user").agg(F.count("*").alias("load"))
    return materialize(
        skew_join(skew_join(heavy_edges, sizes, "item"), item_counts, "user")
    )


def _sum_shared(meetings: DataFrame) -> DataFrame:
    """Sum `shared` per pair with `item < other`. This is the largest shuffle, so it carries only keys and a count."""
    ordered_pairs = meetings.filter(F.col("item") < F.col("other"))
    return ordered_pairs.groupBy("item", "other").agg(F.sum("shared").alias("shared"))


def _symmetrize_pairs(overlaps: DataFrame, sizes: DataFrame) -> DataFrame:
    """Emit each pair in both directions, with the items' user counts as `size` and `other_size`."""
    with_sizes = skew_join(
        skew_join(overlaps, sizes, "item"), sizes.toDF("other", "other_size"), "other"
    )
    column_swaps = {
        "item": "other",
        "size": "other_size",
        "other": "item",
        "other_size": "size",
    }
    reversed_pair = F.struct(
        *(F.col(source).alias(name) for name, source in column_swaps.items())
    )
    return with_sizes.select(
        "shared", F.inline(F.array(F.struct(*column_swaps), reversed_pair))
    )


def _summarize_heavy_user_sets(heavy_edges: DataFrame) -> DataFrame:
    """Compute each item's heavy user count, heaviest user, and a 120-bit fingerprint of its heavy users as `class`.

    The fingerprint is the XOR of the users' SHA-256 digests, which avoids collecting an item's users in one place.
    """
    return materialize(
        heavy_edges.groupBy("item", "size").agg(
            F.count("*").alias("busy_users"),
            F.max_by("user", F.struct("load", "user")).alias("busiest"),
            F.concat_ws(":", *map(F.bit_xor, _hash_user())).alias("class"),
        )
    )


def _hash_user() -> list[Column]:
    digest = F.sha2(F.col("user").cast("string"), 256)
    return [
        F.conv(F.substring(digest, start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    ]


def _find_shared_heavy_users(
    candidates: DataFrame, heavy_edges: DataFrame, heavy_sets: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared heavy user, expanding only the item with fewer heavy users."""
    counts = heavy_sets.select("item", "busy_users")
    with_counts = skew_join(
        skew_join(candidates, counts, "item"),
        counts.toDF("other", "other_busy_users"),
        "other",
    )
    item_has_fewer = F.col("busy_users") <= F.col("other_busy_users")
    oriented = with_counts.withColumns(
        {
            "walked": F.when(item_has_fewer, F.col("item")).otherwise(F.col("other")),
            "probed": F.when(item_has_fewer, F.col("other")).otherwise(F.col("item")),
        }
    )
    # Force a sort-merge join: these rows grow with the data, but compress so well that Spark would broadcast them.
    edges = heavy_edges.select("item", "user").hint("merge")
    expanded = skew_join(oriented, edges.toDF("walked", "user"), "walked")
    matched = skew_join(
        expanded, edges.toDF("probed", "user"), "probed", "user", how="left_semi"
    )
    return matched.withColumn("shared", F.lit(1)).select(*candidates.columns)


def _get_heavy_only_candidates(
    heavy_edges: DataFrame, heavy_sets: DataFrame, k: int
) -> DataFrame:
    """Return the pairs that could reach the top k without sharing a light user, with `shared` set to 0."""
    members = heavy_sets.filter(F.col("busy_users") >= MIN_SHARED_USERS)
    smallest = materialize(top_per_group(members, ["class"], ["size", "item"], k + 1))
    representatives = smallest.filter(F.col("place") == 1).select(
        "item", "class", "busiest"
    )
    class_edges = skew_join(heavy_edges, representatives, "item")
    class_edges = materialize(
        skew_join(
            class_edges,
            class_edges.groupBy("user").agg(F.count("*").alias("classes")),
            "user",
        )
    )

    # Pick the cheaper strategy per class: enumerate subsets, or join to other classes on all but its heaviest user.
    join_cost = F.sum(F.when(F.col("user") != F.col("busiest"), F.col("classes")))
    is_narrow = (F.count("*") <= _MAX_LISTED_USERS) & (
        F.pow(F.lit(2), F.count("*")) <= join_cost
    )
    class_edges = materialize(
        skew_join(
            class_edges,
            class_edges.groupBy("class").agg(is_narrow.alias("is_narrow")),
            "class",
        )
    )

    overlaps = union_by_name(
        [
            _subset_overlaps(_subsets(class_edges), k),
            _get_wide_class_overlaps(_wide_meetings(class_edges), class_edges),
        ]
    )
    candidate_classes = _keep_smallest_per_overlap(overlaps, k).drop(
        "other", "other_size"
    )
    candidate_items = smallest.select("class", "item", "size").toDF(
        "other_class", "other", "other_size"
    )
    top_candidates = _keep_smallest_per_overlap(
        skew_join(candidate_classes, candidate_items, "other_class"), k
    )
    ordered_pair = F.least("item", "other").alias("item"), F.greatest(
        "item", "other"
    ).alias("other")
    return skew_join(members, top_candidates, "class").select(
        *ordered_pair, F.lit(0).alias("shared")
    )


def _keep_smallest_per_overlap(df: DataFrame, k: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("class", "overlap").orderBy("other_size", "other")
    )
    return (
        df.withColumn("place", rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
        .distinct()
    )


def _subsets(class_edges: DataFrame) -> DataFrame:
    """Enumerate each narrow class's subsets of two or more users, as a size (`overlap`) and a two-part fingerprint."""

    def make_subset(overlap: Column, low: Column, high: Column) -> Column:
        return F.struct(overlap.alias("overlap"), low.alias("low"), high.alias("high"))

    def extend_power_set(subsets: Column, user: Column) -> Column:
        def add_user(subset: Column) -> Column:
            return make_subset(
                subset["overlap"] + 1,
                *(subset[half].bitwiseXOR(user[half]) for half in ("low", "high"))
            )

        return F.concat(subsets, F.transform(subsets, add_user))

    zero = F.lit(0).cast("bigint")
    users = F.collect_list(make_subset(zero, *_hash_user())).alias("users")
    narrow_edges = class_edges.filter("is_narrow").repartition(
        get_shuffle_partitions(class_edges), "class"
    )
    classes = narrow_edges.groupBy("class", "item", "size").agg(users)
    power_set = F.inline(
        F.aggregate("users", F.array(make_subset(zero, zero, zero)), extend_power_set)
    )
    return classes.select("class", "item", "size", power_set).filter(
        F.col("overlap") >= MIN_SHARED_USERS
    )


def _subset_overlaps(subsets: DataFrame, k: int) -> DataFrame:
    """Match each subset of a narrow class to the smallest narrow classes containing it; `overlap` is a lower bound.

    Similarity increases with `overlap / (size + other_size)`, so a subset found in `k + 1` classes sets a score
    threshold for the class. A candidate below that threshold with no greater overlap cannot reach the top k for any
    member of the class, and is pruned.
    """
    candidates = F.sort_array(F.collect_list(F.struct("size", "item", "class"))).alias(
        "holders"
    )
    smallest = (
        top_per_group(subsets, ["low", "high"], ["size", "item"], k + 1)
        .groupBy("low", "high")
        .agg(candidates)
    )

    def score(candidate: Column) -> Column:
        return F.col("overlap") / (F.col("size") + candidate["size"])

    def can_reach_top_k(candidate: Column) -> Column:
        return ~(
            (score(candidate) < F.col("bar.closeness"))
            & (F.col("overlap") <= F.col("bar.overlap"))
        )

    min_score = F.coalesce(score(F.get("holders", k)), F.lit(0.0)).alias("closeness")
    threshold = F.max(F.struct(min_score, "overlap")).over(Window.partitionBy("class"))
    with_threshold = skew_join(subsets, smallest, "low", "high").withColumn(
        "bar", threshold
    )
    matched = with_threshold.select(
        "class", "overlap", F.explode(F.filter("holders", can_reach_top_k)).alias("b")
    )
    return matched.selectExpr("class", "overlap", *_OTHER_ITEM_COLUMNS)


def _wide_meetings(class_edges: DataFrame, block_rows: int = 256) -> DataFrame:
    """Return one row per wide class `a`, class `b` and shared user, excluding the heaviest user of `a`.

    This is the only step that can grow superlinearly, when items have dozens of very heavy users in many different
    combinations. The join is therefore salted by block to distribute each user's rows across the cluster.
    """
    wide_edges = class_edges.filter(
        ~F.col("is_narrow") & (F.col("user") != F.col("busiest"))
    )
    block_counts = wide_edges.groupBy("user").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    class_info = F.struct("class", "item", "size", "busiest", "is_narrow")
    salt = F.pmod(F.hash("class"), "blocks")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    salted = skew_join(wide_edges, block_counts, "user").select(
        "user", salt.alias("block"), class_info.alias("a")
    )
    replicated = skew_join(class_edges, block_counts, "user").select(
        "user", all_salts.alias("block"), class_info.alias("b")
    )
    return salted.repartition(
        get_shuffle_partitions(class_edges), "user", "block"
    ).join(replicated, ["user", "block"])


def _get_wide_class_overlaps(meetings: DataFrame, class_edges: DataFrame) -> DataFrame:
    """Compute the overlaps between wide classes and all other classes, in both directions."""
    join_keys = {"user": F.col("a.busiest"), "class": F.col("b.class")}
    pair_counts = meetings.groupBy("a", "b").count().withColumns(join_keys)
    with_heaviest_match = skew_join(
        pair_counts,
        class_edges.select(*join_keys, F.lit(1).alias("also")),
        *join_keys,
        how="left"
    )
    reversed_pair = F.when(
        F.col("b.is_narrow"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    overlap = (F.col("count") + F.coalesce("also", F.lit(0))).alias("overlap")
    directed = with_heaviest_match.select(
        overlap, F.inline(F.array(F.struct("a", "b"), reversed_pair))
    ).dropna()
    return directed.filter(F.col("overlap") >= MIN_SHARED_USERS).selectExpr(
        "a.class", "overlap", *_OTHER_ITEM_COLUMNS
    )
