"""Tests for the models using reference solutions, held-out data and degenerate inputs."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewlake import session
from dewlake.models import classifiers, recommendations, topics
from dewlake.queries import models, sql
from dewlake.queries.common import build_silver_view
from dewlake.reports.totals import compute_product_stats
from dewlake.sources.inputs import read_input
from tests.helpers import (
    assert_same_rows,
    get_repartition_count,
    connect_duckdb,
    table,
    values,
)

CUTOFF = datetime(2025, 3, 10)


def select(data_dir, query, **sources):
    """Run `query` in DuckDB and return its rows. `sources` maps query placeholders to stored SQL statement names."""
    statements = {
        name: f"({sql.build_statement(source)})" for name, source in sources.items()
    }
    return connect_duckdb(data_dir).sql(query.format(**statements)).fetchall()


@pytest.mark.parametrize(
    ("score", "column", "flipped"),
    [
        (classifiers.review_sentiment, "rating", "6 - rating"),
        (
            classifiers.missing_thumb_prediction,
            "thumb",
            "if(thumb = 'thumb_up', 'thumb_down', 'thumb_up')",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_data, score, column, flipped
):
    reviews_df = read_input(spark, small_data, "bronze_review").withColumn(
        "reviewer_name", F.col("id").cast("string")
    )
    flipped_df = reviews_df.withColumn(
        column, F.expr(f"if(created_at < '2025-03-10', {column}, {flipped})")
    )
    before, after = (
        dict(values(score(df, CUTOFF.date()).drop("label")))
        for df in (reviews_df, flipped_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize(
    "score", [classifiers.review_sentiment, classifiers.missing_thumb_prediction]
)
def test_classifiers_handle_single_class_and_edge_case_training_data(
    spark, awkward_data, score
):
    train_row = {
        "id": 1,
        "rating": 5,
        "thumb": "thumb_up",
        "review_text": "good",
        "created_at": datetime(2025, 1, 1),
    }
    assert values(
        score(table(spark, "bronze_review", train_row, {"id": 2}), CUTOFF.date())
    ) == [(2, None, 2 / 3)]
    predictions = score(
        read_input(spark, awkward_data, "bronze_review"), CUTOFF.date()
    ).collect()
    assert predictions and all(0 <= row[2] <= 1 for row in predictions)


@pytest.mark.parametrize("between", [30, 5000])
def test_cooccurrence_includes_products_far_apart_in_user_history(spark, between):
    # Synthetic review histories: users "a" and "b" share only their first and last products.
    first, middle, last = (datetime(2025, 1, day) for day in (1, 2, 3))
    rows = [
        ("a", 0, first),
        ("b", 0, first),
        ("c", 0, first),
        ("a", 1, last),
        ("b", 1, last),
    ]
    rows += [("ab"[n % 2], 2 + n, middle) for n in range(2 * between)]
    reviews_df = spark.createDataFrame(
        rows, "reviewer_name string, product_id long, created_at timestamp_ntz"
    )
    result_df = recommendations.product_recommendations(
        spark.range(2 + 2 * between), reviews_df, CUTOFF.date(), k=1
    )
    (best,) = result_df.filter("reviewer_name = 'c'").collect()
    assert best.product_id == 1 and best.score == pytest.approx(
        2 / (3 + recommendations.SMOOTHING) + 2 / 3
    )


def test_topic_distributions_are_closer_within_departments(spark, data):
    distributions = defaultdict(dict)
    for row in models.review_topics(spark, data).dropna(subset="topic").collect():
        distributions[row.category_id][row.topic] = row.share
        assert row.top_terms
    assert all(
        sum(distribution.values()) == pytest.approx(1)
        for distribution in distributions.values()
    )

    department_by_category = dict(
        select(
            data, "SELECT id, string_split(category_url, '/')[-2] FROM bronze_category"
        )
    )
    distances = defaultdict(list)
    for first in distributions:
        for second in distributions.keys() - {first}:
            distance = sum(
                abs(share - distributions[second][topic])
                for topic, share in distributions[first].items()
            )
            distances[
                department_by_category[first] == department_by_category[second]
            ].append(distance)
    assert np.mean(distances[True]) < 0.4 * np.mean(distances[False])


def test_detects_cross_category_topic_and_counts_every_reviewed_product(spark, data):
    silver = build_silver_view(spark, data)
    topic_terms = ["courier", "parcel", "dented", "refund", "delayed"]
    # Inject a synthetic topic into the reviews of a quarter of the products, regardless of category.
    injected_text = F.concat_ws(
        " ", "review_text", F.when(F.col("product_id") % 4 == 0, F.lit(topic_terms))
    )
    text_with_nulls = F.when(F.col("product_id") % 25 > 0, injected_text)
    silver = silver._replace(
        reviews=silver.reviews.withColumn("review_text", text_with_nulls)
    )
    rows = topics.review_topics(silver, topics=14).collect()
    assert any(
        set(topic_terms) <= set(row.top_terms.split(", "))
        for row in rows
        if row.topic is not None
    )
    product_counts = Counter(
        category for row in rows for category in [row.category_id] * row.product_count
    )
    assert product_counts == Counter(
        values(compute_product_stats(silver), "category_id")
    )
    assert any(row.topic is None for row in rows)


@pytest.mark.parametrize("query", [models.product_segments, models.review_topics])
def test_unsupervised_models_handle_edge_case_rows(spark, awkward_data, query):
    assert query(spark, awkward_data).collect()


@pytest.mark.parametrize(
    "query",
    [
        models.reviewer_adjusted_rating,
        models.review_sentiment,
        models.missing_thumb_prediction,
        models.product_recommendations,
        models.product_segments,
        models.review_topics,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_recommendation_candidates_are_split_into_bounded_partitions(
    spark, monkeypatch
):
    columns = (
        "string(id % 40) AS reviewer_name",
        "id % 25 AS product_id",
        "date'2025-01-01' AS created_at",
    )
    inputs = (
        spark.range(25),
        spark.range(120).selectExpr(*columns),
        models.TRAINING_CUTOFF,
    )
    expected = recommendations.product_recommendations(*inputs).collect()
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    result_df = recommendations.product_recommendations(*inputs)
    assert get_repartition_count(result_df, "user", "item") >= 120 * 20 / 100
    assert len(expected) == 40 * 10
    assert_same_rows(result_df, expected)
