"""Tests for the generic operators against brute-force results, using many partitions to cover partition boundaries."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dewlake.operators import neighbours
from dewlake.operators.components import connected_components, build_edges_by_key
from dewlake.operators.groups import first_per_key, last_per_key
from dewlake.operators.integrity import find_duplicate_keys
from dewlake.operators.joins import salted_lookup
from dewlake.operators.neighbours import nearest_neighbours
from dewlake.operators.ordering import (
    add_cumulative_totals,
    assign_surrogate_ids,
    add_row_numbers,
    with_previous_row,
)
from dewlake.sources import files
from dewlake.sources.scratch import materialize, short_lived
from tests.helpers import assert_same_rows, settings, values


@pytest.fixture
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_first_and_last_per_key_treat_null_as_a_key(spark):
    df = spark.createDataFrame(
        [(None, 2, "b"), (None, 1, None), ("k", 3, "c")],
        "key string, n int, value string",
    )
    assert values(first_per_key(df, ["key"], ["n"], size=F.count("*"))) == [
        (None, 1, None, 2),
        ("k", 3, "c", 1),
    ]
    assert values(last_per_key(df, ["key"], ["n"])) == [(None, 2, "b"), ("k", 3, "c")]


def test_single_null_is_a_violation_only_for_non_nullable_keys(spark):
    df = spark.createDataFrame(
        [(None, None), (4, None), (4, "")], "id bigint, url string"
    )
    assert values(find_duplicate_keys(df, "id", nullable=False)) == [
        (None, 1, None),
        ("4", 2, 4),
    ]
    assert values(find_duplicate_keys(df, "url")) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_and_null_keys(spark, how):
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(4000).selectExpr("nullif(id, 0) AS key", "-id AS value")
    static_shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, static_shuffle_conf):
        joined_rows = (
            salted_lookup(df, lookup_df, "key", "id", how)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_same_rows([row[:-1] for row in joined_rows], df.join(lookup_df, "key", how))
    assert max(Counter(row.task for row in joined_rows).values()) < 0.15 * len(
        joined_rows
    )


def test_row_numbers_are_contiguous_regardless_of_key_distribution(
    spark, many_partitions
):
    keys = random.Random(1).sample([*range(-50, 900), -(2**62), 2**62], 700)
    numbered_df = add_row_numbers(
        spark.createDataFrame(zip(keys), "key bigint"), ["key"], "n", start=2**40
    )
    assert values(numbered_df, "n", "key") == list(enumerate(sorted(keys), 2**40))


def test_row_can_reserve_a_range_of_row_numbers(spark, many_partitions):
    numbered_df = add_row_numbers(
        spark.range(1, 200).repartition(3), ["id"], "n", start=5, taking=F.col("id")
    )
    assert values(numbered_df, "id", "n") == [
        (n, 5 + n * (n - 1) // 2) for n in range(1, 200)
    ]


def test_surrogate_ids_are_assigned_only_to_rows_matching_condition(
    spark, many_partitions
):
    df = spark.range(9).toDF("seq")
    condition = F.when(F.col("seq") != 4, F.col("seq") % 2 == 0)
    ids = dict(values(assign_surrogate_ids(df, ["seq"], 10, condition), "seq", "id"))
    assert ids == dict.fromkeys(range(9)) | {0: 10, 2: 11, 6: 12, 8: 13}


def test_previous_row_is_found_across_block_boundaries(spark, many_partitions):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 6 + [None, "a", str(step)]), step) for step in range(300)
    ]
    result_df = with_previous_row(
        spark.createDataFrame(rows, "key string, step int"),
        ["key"],
        ["step"],
        block_bits=2,
    )
    last_step_by_key, expected = {}, []
    for key, step in rows:
        expected.append((step, last_step_by_key.get(key)))
        last_step_by_key[key] = step
    assert values(result_df, "step", "previous.step") == expected


@pytest.mark.parametrize(("combine", "fold"), [(F.sum, sum), (F.min, min)])
def test_cumulative_totals_span_block_boundaries(spark, combine, fold):
    rng = random.Random(3)
    rows = [
        (key, level, rng.randrange(99))
        for key in (None, "a")
        for level in rng.sample([*range(90), 10**17], 40)
    ]
    levels_df = spark.createDataFrame(rows, "key string, level bigint, value bigint")
    expected = []
    for key, level, value in rows:
        preceding = [
            v for k, other_level, v in rows if k == key and other_level < level
        ]
        expected.append(
            (
                key,
                level,
                value,
                fold(preceding) if preceding else None,
                fold(v for k, _, v in rows if k == key),
            )
        )
    result_df = add_cumulative_totals(
        levels_df, "key", "level", "value", combine, block_bits=3
    )
    assert_same_rows(result_df.select(*levels_df.columns, "below", "total"), expected)


@pytest.mark.parametrize(
    "label", [int, lambda node: f"{'aé🙂ｚ'[node % 4]}{node}"], ids=["numbers", "texts"]
)
def test_connected_components_handle_long_chains_hubs_and_random_edges(
    spark, many_partitions, label
):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 2000), 1000)
    groups = [(n, n + 1) for n in range(999)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    groups += [range(2000, 2400), *((2999, n) for n in range(2400, 2800)), (5000,)]
    groups += [rng.sample(range(3000, 3600), 2) for _ in range(300)]
    components = {label(node): {label(node)} for group in groups for node in group}
    for group in groups:
        merged = set().union(*(components[label(node)] for node in group))
        components.update(dict.fromkeys(merged, merged))
    members = [(label(node), key) for key, group in enumerate(groups) for node in group]
    df = spark.createDataFrame(
        [*members, (label(0), None), (label(5000), None)], ["member", "key"]
    )
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert_same_rows(
        connected_components(build_edges_by_key(df, "member", "key"), chunk_edges=500),
        expected,
    )


def test_connected_components_handle_small_chunks_and_delete_intermediate_output(spark):
    nodes = random.Random(5).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (999, n) for n in range(500, 700)
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ), short_lived(spark):
        result_df = connected_components(
            spark.createDataFrame(edges, "node long, parent long"), chunk_edges=64
        )
        assert values(result_df.groupBy("component", "size").count()) == [
            (0, 300, 300),
            (500, 201, 201),
        ]
        assert (
            len(
                files.glob_paths(
                    spark, result_df.inputFiles()[0].rsplit("/", 2)[0], "*"
                )
            )
            == 1
        )


def brute_force_neighbours(pairs, k):
    users_by_item, rows = defaultdict(set), []
    for user, item in pairs:
        users_by_item[item].add(user)
    for item, users in users_by_item.items():
        scored = [
            (
                len(users & other_users) / len(users | other_users),
                len(users & other_users),
                -other,
            )
            for other, other_users in users_by_item.items()
        ]
        top_k = sorted(
            (entry for entry in scored if entry[1] >= 2 and -entry[2] != item),
            reverse=True,
        )[:k]
        for rank, (score, shared, other) in enumerate(top_k, 1):
            rows.append(
                (
                    item,
                    rank,
                    -other,
                    shared,
                    score,
                    len(users),
                    len(users_by_item[-other]),
                )
            )
    return rows


@pytest.mark.parametrize("busy_above", [1, 4, 30, 1000])
def test_neighbours_are_exact_for_any_heavy_user_threshold(spark, busy_above):
    rng = random.Random(busy_above)
    item_counts = [150, 110, 90, 60, 35] + [rng.randrange(1, 9) for _ in range(70)]
    pairs = [
        (f"user {user}", item)
        for user, count in enumerate(item_counts)
        for item in rng.sample(range(160), count)
    ]
    result_df = nearest_neighbours(
        spark.createDataFrame(pairs, "user string, item bigint"), 3, busy_above
    )
    assert_same_rows(result_df, brute_force_neighbours(pairs, 3))


def test_neighbours_are_exact_with_hundreds_of_heavy_user_combinations(spark):
    rng = random.Random(6)
    pairs = [
        (f"user {user}", item)
        for user in range(14)
        for item in rng.sample(range(900), 600 - 40 * user)
    ]
    result_df = nearest_neighbours(
        spark.createDataFrame(pairs, "user string, item bigint"), 5
    )
    assert_same_rows(result_df, brute_force_neighbours(pairs, 5))


def test_each_item_pair_is_aggregated_once_without_size_columns(spark, monkeypatch):
    pair_count_dfs = []
    original_sum_shared = neighbours._sum_shared

    def sum_shared_spy(cooccurrences):
        pair_count_dfs.append(original_sum_shared(cooccurrences))
        return pair_count_dfs[-1]

    monkeypatch.setattr(neighbours, "_sum_shared", sum_shared_spy)
    pairs = [(user, item) for user in "ab" for item in (1, 2, 3)]
    result_df = nearest_neighbours(
        spark.createDataFrame(pairs, "user string, item bigint"), 2
    )
    assert_same_rows(result_df, brute_force_neighbours(pairs, 2))
    assert [values(df) for df in pair_count_dfs] == [[(1, 2, 2), (1, 3, 2), (2, 3, 2)]]


@pytest.mark.parametrize("busy_above", [2, 128])
def test_null_users_count_towards_size_but_not_overlap_and_null_items_are_excluded(
    spark, busy_above
):
    pairs = [(user, item) for user in ("a", "b", None) for item in (1, 2, None)] + [
        ("a", 3),
        ("c", 1),
    ]
    result_df = nearest_neighbours(
        spark.createDataFrame(pairs, "user string, item bigint"), 3, busy_above
    )
    assert values(result_df) == [(1, 1, 2, 2, 0.4, 4, 3), (2, 1, 1, 2, 0.4, 3, 4)]


@pytest.mark.parametrize(
    "pairs", [[], [("a", item) for item in range(5)]], ids=["no pairs", "one busy user"]
)
def test_items_without_enough_shared_users_have_no_neighbours(spark, pairs):
    assert (
        nearest_neighbours(
            spark.createDataFrame(pairs, "user string, item bigint"), 3, 2
        ).collect()
        == []
    )


def test_users_with_every_item_do_not_cause_quadratic_work(spark):
    num_items = 100_000
    pairs_df = spark.range(num_items).select(
        F.explode(F.lit(["a", "b", "c"])).alias("user"), F.col("id").alias("item")
    )
    result_df = nearest_neighbours(materialize(pairs_df), 2)
    neighbour_counts = Counter(
        dict(
            result_df.filter("shared = 3 AND similarity = 1")
            .groupBy("other")
            .count()
            .collect()
        )
    )
    assert neighbour_counts == {0: num_items - 1, 1: num_items - 1, 2: 2}


def test_intermediate_rows_grow_subquadratically_with_many_heavy_users(
    spark, monkeypatch
):
    row_counts = Counter()

    def with_row_count(step):
        def wrapper(*args):
            df = step(*args)
            row_counts[num_items] += df.count()
            return df

        return wrapper

    for name in ("_subsets", "_subset_overlaps", "_wide_meetings"):
        monkeypatch.setattr(neighbours, name, with_row_count(getattr(neighbours, name)))
    for num_items in (1200, 600):
        rng = random.Random(7)
        pairs = [
            (f"user {user}", item)
            for user in range(24)
            for item in rng.sample(range(num_items), num_items * 3 // 10)
        ]
        result_df = nearest_neighbours(
            spark.createDataFrame(pairs, "user string, item bigint"), 5
        )
    assert_same_rows(result_df, brute_force_neighbours(pairs, 5))
    assert row_counts[1200] < 3 * row_counts[600], row_counts
