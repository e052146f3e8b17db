"""The review dashboard: five filters, three KPIs, six breakdowns and two product charts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewlake.functions.reviews import (
    OTHER_PLATFORM,
    PLATFORM_STORES,
    SKIN_TONES,
    SKIN_TYPES,
    UNDERTONES,
    UNKNOWN,
)
from dewlake.functions.times import date_literal
from dewlake.layer import Layer
from dewlake.operators.joins import union_by_name
from dewlake.plans.gold import denormalize_reviews
from dewlake.reports import products
from dewlake.reports.totals import (
    MEASURES,
    avg_rating,
    compute_review_totals,
    sum_columns,
    with_averages,
)
from dewlake.session import repartition_by_workload
from dewlake.sources.scratch import materialize

# The categorical filters, with the values that cleaning can produce for each.
CHOICE_FILTERS = {
    "platform": (*PLATFORM_STORES, OTHER_PLATFORM),
    "skin_type": (*SKIN_TYPES, UNKNOWN),
    "skin_tone": (*SKIN_TONES, UNKNOWN),
    "undertone": (*UNDERTONES, UNKNOWN),
}
BREAKDOWN_COLUMNS = (
    "undertone",
    "skin_tone",
    "skin_type",
    "usage_period",
    "rating",
    "reviewer_age",
)
ALL_OPTION = "All"


@dataclass(frozen=True)
class ReviewFilter:
    """The dashboard's filter selections. A review must match all of them; filters left as None are ignored.

    The date range is inclusive; setting either bound excludes reviews without a date.
    """

    platform: Sequence[str] | None = None
    skin_type: Sequence[str] | None = None
    skin_tone: Sequence[str] | None = None
    undertone: Sequence[str] | None = None
    start: date | None = None
    end: date | None = None

    def condition(self) -> Column:
        """Return the filter as a predicate over silver reviews or the mart."""
        predicate = F.lit(True)
        for name in CHOICE_FILTERS:
            selected = getattr(self, name)
            if selected is not None:
                predicate &= F.col(name).isin(
                    [selected] if isinstance(selected, str) else list(selected)
                )
        if self.start is not None:
            predicate &= F.col("review_date") >= date_literal(self.start)
        if self.end is not None:
            predicate &= F.col("review_date") <= date_literal(self.end)
        return predicate

    def apply(self, silver: Layer) -> Layer:
        """Return silver with only the matching reviews, for use in any report. The predicate is pushed down to the scan."""
        return silver._replace(reviews=silver.reviews.filter(self.condition()))


def filter_reviews(silver: Layer, filters: ReviewFilter = ReviewFilter()) -> DataFrame:
    """Return the fact rows that match `filters`, including the filter columns."""
    id_cols = ("review_id", "product_id", "category_id")
    return denormalize_reviews(filters.apply(silver)).select(
        *id_cols, "rating", *CHOICE_FILTERS, "review_date"
    )


def compute_overall_totals(silver: Layer) -> DataFrame:
    """Compute the dashboard KPIs. Products and categories count only if they have a review."""
    return _aggregate_kpis(compute_review_totals(silver))


def _aggregate_kpis(per_product: DataFrame) -> DataFrame:
    return per_product.agg(
        F.count("*").alias("total_products"),
        F.count_distinct("category_id").alias("total_categories"),
        F.coalesce(F.sum("review_count"), F.lit(0)).alias("total_reviews"),
    )


def count_reviews_by(silver: Layer, attribute: str) -> DataFrame:
    """Count reviews by one of `BREAKDOWN_COLUMNS`, including null and unknown values so the counts sum to the total."""
    return (
        compute_review_totals(silver, attribute)
        .groupBy(attribute)
        .agg(*sum_columns("review_count"))
    )


def build_filter_cube(silver: Layer) -> DataFrame:
    """Compute the KPIs for every combination of the four single-choice filters, where `All` means unfiltered.

    Distinct counts are not additive, so each product's rows are exploded into the 16 combinations they match. The rows
    are already partitioned by product (a few hundred per product at most), so re-aggregating them needs no shuffle.
    The partition count scales with the exploded row count, so a larger history adds tasks instead of enlarging them.
    """
    estimated_rows = silver.reviews.count() * 2 ** len(CHOICE_FILTERS)
    combinations = repartition_by_workload(
        compute_review_totals(silver, *CHOICE_FILTERS), estimated_rows, "product_id"
    )
    for name in CHOICE_FILTERS:
        combinations = combinations.withColumn(
            name, F.explode(F.array(name, F.lit(ALL_OPTION)))
        )
    per_product = combinations.groupBy(
        "product_id", "category_id", *CHOICE_FILTERS
    ).agg(*sum_columns())
    per_category = per_product.groupBy("category_id", *CHOICE_FILTERS).agg(
        *sum_columns(), F.count("*").alias("products")
    )
    return (
        per_category.groupBy(*CHOICE_FILTERS)
        .agg(
            *sum_columns(),
            F.sum("products").alias("total_products"),
            F.count("*").alias("total_categories"),
        )
        .select(
            *CHOICE_FILTERS,
            F.col("review_count").alias("total_reviews"),
            "total_products",
            "total_categories",
            avg_rating(),
        )
    )


def build_tiles(silver: Layer, filters: ReviewFilter = ReviewFilter()) -> DataFrame:
    """Build every dashboard tile for `filters` as one long-format table, from a single scan of the reviews.

    A KPI tile has only an `amount`. A breakdown has one row per `label`. A product chart has one row per category and
    rank (the `label`), with the product's review count as `amount`.
    """
    product_cols = ("product_id", "category_id", "price")
    review_totals = compute_review_totals(filters.apply(silver), *BREAKDOWN_COLUMNS)
    review_totals = materialize(
        review_totals.select(*product_cols, *BREAKDOWN_COLUMNS, *MEASURES)
    )
    product_stats = with_averages(
        materialize(review_totals.groupBy(*product_cols).agg(*sum_columns()))
    )

    kpis = _aggregate_kpis(product_stats).unpivot([], None, "tile", "amount")
    breakdowns = (
        review_totals.select(
            "review_count", *(F.col(name).cast("string") for name in BREAKDOWN_COLUMNS)
        )
        .unpivot("review_count", None, "tile", "label")
        .groupBy("tile", "label")
        .agg(F.sum("review_count").alias("amount"))
    )
    charts = {
        "top_product": products.get_top_rated(product_stats),
        "cheapest_high_rated": products.get_cheapest_above_rating(product_stats),
    }
    chart_tiles = [
        chart.select(
            F.lit(tile).alias("tile"),
            F.col("place").cast("string").alias("label"),
            "category_id",
            "product_id",
            F.col("review_count").alias("amount"),
        )
        for tile, chart in charts.items()
    ]
    return union_by_name([*chart_tiles, breakdowns, kpis])
