"""Tests for individual dashboard filters and boundary conditions in the product charts."""

from datetime import date

import pytest

from dewlake import session
from dewlake.layer import Layer
from dewlake.plans.silver import clean
from dewlake.queries import dashboard, sql
from dewlake.reports import products
from dewlake.reports.dashboard import build_filter_cube
from tests.helpers import assert_same_rows, get_repartition_count, table, values


def test_rating_threshold_is_exclusive_and_prices_compare_numerically(spark):
    catalog = {
        1: ("Rp. 5.000", [4, 5]),
        2: ("Rp. 90.000", [4, 5, 5]),
        3: ("Rp. 100.000", [5]),
        4: (None, [5, 5]),
    }
    product_ratings = [
        (product, rating)
        for product, (_, ratings) in catalog.items()
        for rating in ratings
    ]
    bronze = Layer(
        table(spark, "bronze_category", {"id": 1}),
        table(
            spark,
            "bronze_product",
            *(
                {"id": key, "category_id": 1, "price": catalog[key][0]}
                for key in catalog
            ),
        ),
        table(
            spark,
            "bronze_review",
            *(
                {"id": n, "product_id": p, "rating": r}
                for n, (p, r) in enumerate(product_ratings)
            ),
        ),
    )
    silver = clean(bronze)
    assert values(
        products.get_cheapest_high_rated_per_category(silver), "product_id"
    ) == [2]
    assert values(
        products.get_cheapest_high_rated_per_category(silver, threshold=4.9),
        "product_id",
    ) == [3]
    assert values(
        products.get_top_products_per_category(silver, k=2), "place", "product_id"
    ) == [(1, 4), (2, 3)]


def test_filter_cube_partition_count_scales_with_review_count(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 16)
    cores = spark.sparkContext.defaultParallelism
    for count in (2 * cores, 4 * cores):
        bronze = Layer(
            table(spark, "bronze_category", {"id": 1}),
            table(
                spark,
                "bronze_product",
                *({"id": n, "category_id": 1, "price": f"Rp. {n}"} for n in (1, 2)),
            ),
            table(
                spark,
                "bronze_review",
                *(
                    {"id": n, "product_id": 1 + n % 2, "rating": 4}
                    for n in range(count)
                ),
            ),
        )
        cube_df = build_filter_cube(clean(bronze))
        assert get_repartition_count(cube_df, "product_id") == count
        assert (
            values(cube_df, "total_reviews", "total_products", "total_categories")
            == [(count, 2, 1)] * 16
        )
