"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dewlake.operators.joins import skew_join
from dewlake.plans import gold, silver
from dewlake.queries import all_queries, dashboard, products, quality, reviews
from dewlake.reports.dashboard import ReviewFilter, compute_overall_totals
from dewlake.sources.inputs import read_bronze, read_pages
from tests.helpers import day, settings

REPORTS = [
    name
    for name, query in all_queries().items()
    if query.__module__
    in {module.__name__ for module in (dashboard, products, quality, reviews)}
]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, small_data, plan_of, name
):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(all_queries()[name](spark, small_data))
    assert not re.search("Broadcast|Cartesian|EvalPython|MapInArrow", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, plan_of, how):
    df = spark.range(0, 300_000, numPartitions=16)
    df = df.selectExpr("if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS payload")
    lookup_df = (
        spark.range(4000)
        .groupBy(F.expr("id % 4000 AS key"))
        .agg(F.min("id").alias("first"))
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        result_df = skew_join(df, lookup_df, "key", how=how).groupBy("key").max()
        result_df.collect()
        assert "skew=true" in plan_of(result_df)


def test_cheapest_high_rated_prunes_review_columns_and_limits_before_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(products.cheapest_high_rated_per_category(spark, small_data))
    assert "ReadSchema: struct<product_id:bigint,rating:int>" in plan
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_reviews_are_cleaned_without_a_shuffle(spark, small_data, plan_of):
    assert "Exchange" not in plan_of(
        silver.clean(read_bronze(spark, small_data)).reviews
    )


def test_dashboard_filters_are_pushed_down_to_silver_scan(
    spark, small_data, warehouse, plan_of
):
    silver.store(warehouse, silver.clean(read_bronze(spark, small_data)))
    filtered = ReviewFilter(skin_type=["Dry"], start=date(2025, 1, 1)).apply(
        warehouse.layer("silver")
    )
    plan = plan_of(compute_overall_totals(filtered), "formatted")
    assert (
        "EqualTo(skin_type,Dry)" in plan
        and "GreaterThanOrEqual(review_date,2025-01-01)" in plan
    )


def test_review_mart_broadcasts_small_catalog_and_salts_large_catalog(
    spark, large_data, plan_of
):
    cleaned = silver.clean(read_bronze(spark, large_data))
    assert re.search(
        r"BroadcastHashJoin \[product_id.*BuildRight",
        plan_of(gold.build_review_mart(cleaned)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert re.search(
            r"SortMergeJoin \[product_id\S+ _salt",
            plan_of(gold.build_review_mart(cleaned)),
        )
