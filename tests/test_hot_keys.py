"""Tests that join partitions stay balanced when one hot key holds a third of the rows, even with AQE disabled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dewlake.layer import Layer
from dewlake.models import recommendations
from dewlake.operators.components import build_edges_by_key
from dewlake.plans import gold
from dewlake.queries.models import TRAINING_CUTOFF
from dewlake.reports.products import find_cheaper_alternatives
from tests.helpers import settings


@pytest.fixture(autouse=True)
def shuffled_as_planned(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def rows(spark):
    return spark.range(3000, numPartitions=2).selectExpr(
        "id", "id AS seq", "if(id % 3 = 0, 0, id) AS key"
    )


def assert_no_skew(joined_df):
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id(), "*").collect()
    )
    assert (
        partition_sizes.total() > 900
        and max(partition_sizes.values()) < 0.2 * partition_sizes.total()
    )


def make_catalog_layer(df):
    products_df = df.selectExpr(
        "id", "key AS category_id", "key AS price", "1 AS rating", "1 AS reviews"
    )
    reviews_df = df.selectExpr("id AS product_id", "id % 5 AS rating", "1 AS thumb")
    return Layer(
        df.selectExpr("id", "'name' AS category_name"), products_df, reviews_df
    )


def test_categorized_products_avoid_skew_on_hot_category(rows):
    assert_no_skew(gold.get_categorized_products(make_catalog_layer(rows)))


def test_cheaper_alternatives_avoid_skew_on_hot_price_within_category(rows):
    assert_no_skew(find_cheaper_alternatives(make_catalog_layer(rows)))


def test_build_edges_avoids_skew_on_hot_key(rows):
    assert_no_skew(build_edges_by_key(rows, "id", "key"))


def test_recommendations_avoid_skew_in_rank_join(rows, monkeypatch):
    joins_by_key = {}
    original_lookup = recommendations.salted_lookup

    def lookup_spy(left, right, key, *args, **kwargs):
        joins_by_key[key] = original_lookup(left, right, key, *args, **kwargs)
        return joins_by_key[key]

    monkeypatch.setattr(recommendations, "salted_lookup", lookup_spy)
    reviews_df = rows.selectExpr(
        "string(id) AS reviewer_name",
        "id AS product_id",
        "date'2025-01-01' AS created_at",
    )
    recommendations.product_recommendations(rows, reviews_df, TRAINING_CUTOFF, k=1)
    assert_no_skew(joins_by_key["rank"])
