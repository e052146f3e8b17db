"""Build gold from silver: a star schema with one fact row per review, and a denormalized mart for dashboards."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewlake import schemas
from dewlake.layer import ENTITY_TYPES, Layer
from dewlake.operators.joins import salted_lookup, union_by_name
from dewlake.operators.ordering import get_max_id
from dewlake.plans.silver import sort_partitions_by_date, read_silver
from dewlake.session import run_concurrently
from dewlake.sources.scratch import materialize
from dewlake.sources.warehouse import Warehouse

MART_COLUMNS = (
    "review_id",
    "product_id",
    "category_id",
    "category_name",
    "brand_name",
    "product_name",
    "price",
    "rating",
    "thumb",
    "review_date",
    "reviewer_name",
    "reviewer_age",
    "skin_type",
    "skin_tone",
    "undertone",
    "usage_period",
    "platform",
)


def build_dim_category(silver_categories: DataFrame) -> DataFrame:
    return silver_categories.select(*schemas.DIM_CATEGORY.names)


def dim_product(silver_products: DataFrame) -> DataFrame:
    return silver_products.select(*schemas.DIM_PRODUCT.names)


def dim_review(silver_reviews: DataFrame) -> DataFrame:
    return silver_reviews.select(*schemas.DIM_REVIEW.names)


def get_categorized_products(silver: Layer) -> DataFrame:
    """Return products whose category exists, with the category name. Only their reviews appear in the fact table."""
    products = silver.products.withColumnsRenamed(
        {"id": "product_id", "rating": "listed_rating", "reviews": "listed_reviews"}
    )
    # Group by id so the optimizer knows the join key is unique. Otherwise it estimates the join size as the product of
    # both sides' sizes, and shuffles the reviews even when the product catalogue is small enough to broadcast.
    categories = silver.categories.groupBy(F.col("id").alias("category_id")).agg(
        F.any_value("category_name").alias("category_name")
    )
    return salted_lookup(products, categories, "category_id", "product_id")


def join_reviews_to_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Join silver reviews to the output of `get_categorized_products`, dropping reviews with no matching product."""
    return salted_lookup(
        reviews.withColumnRenamed("id", "review_id"),
        products,
        "product_id",
        "review_id",
    )


def denormalize_reviews(silver: Layer) -> DataFrame:
    """Return silver review, product and category attributes at the grain of the fact table."""
    return join_reviews_to_products(silver.reviews, get_categorized_products(silver))


def fact_product_review(silver: Layer) -> DataFrame:
    return denormalize_reviews(silver).select(*schemas.FACT.names)


def build_review_mart(silver: Layer) -> DataFrame:
    """Build the review mart at the grain of the fact table, including reviewer attributes the star schema omits."""
    return denormalize_reviews(silver).select(*MART_COLUMNS)


def build_star_tables(silver: Layer) -> dict[str, DataFrame]:
    return {
        "dim_category": build_dim_category(silver.categories),
        "dim_product": dim_product(silver.products),
        "dim_review": dim_review(silver.reviews),
        "fact_product_review": sort_partitions_by_date(fact_product_review(silver)),
    }


def rebuild_gold(
    warehouse: Warehouse,
    database: str = "gold",
    new_reviews_only: bool = False,
    before_switch: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Rebuild the four gold tables from stored silver and publish them in the catalog as `<database>.<table>`.

    This is a blue-green swap: the old tables remain readable, even after a crash, until all four new ones are complete.
    `before_switch` is called just before the swap with the old and new fact tables.

    With `new_reviews_only`, the review dimension is updated incrementally from new or changed silver loads. The fact
    table is always rebuilt, since any review's product may have been added or removed, but this reads no review text.
    """
    star_dfs = build_star_tables(read_silver(warehouse))
    review_history = warehouse.table("silver/review")
    star = warehouse.star()
    current_tables = star.current()
    staging_tables = star.idle()
    if star.exists():
        # If a previous run stopped right after its swap, the catalog still points to the directories written below.
        _publish(warehouse, database)
    writes = {
        name: partial(staging_tables[name].replace, df) for name, df in star_dfs.items()
    }
    if new_reviews_only:
        if current_tables["dim_review"].only_grows_with(review_history):
            staging_tables["dim_review"] = current_tables["dim_review"]
        writes["dim_review"] = partial(
            staging_tables["dim_review"].catch_up, review_history, dim_review
        )
    run_concurrently(warehouse.spark, *writes.values())
    if before_switch:
        before_switch(
            current_tables["fact_product_review"].read(),
            staging_tables["fact_product_review"].read(),
        )
    star.switch_to(staging_tables)
    _publish(warehouse, database)


def _publish(warehouse: Warehouse, database: str) -> None:
    spark = warehouse.spark
    tables = warehouse.star().current()
    sql_args = {"name": database, "location": f"{warehouse.root}/gold"}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        args=sql_args,
    )
    run_concurrently(
        spark,
        *(
            partial(table.publish, f"{database}.{name}")
            for name, table in tables.items()
        ),
    )


def get_max_review_id(fact: DataFrame) -> int:
    return get_max_id(fact.select(F.col("review_id").alias("id")))


def detect_fact_changes(
    old_fact: DataFrame, new_fact: DataFrame, last_id: int | None = None
) -> DataFrame:
    """Return changed fact rows, with `change_kind` set to `inserted`, `deleted` or `moved` (category changed).

    Per-product checksums detect changes in reviews up to `last_id`. Only the changed products' reviews, and all later
    reviews, are compared row by row. `last_id` only affects performance; if omitted, it is computed with an extra scan
    of `old_fact`.
    """
    in_checksum_range = (
        F.col("review_id")
        <= (get_max_review_id(old_fact) if last_id is None else last_id)
    ).eqNullSafe(True)
    checksum_diff = F.bit_xor(F.xxhash64("review_id", "category_id")).alias(
        "difference"
    )
    checksums = (
        union_by_name([old_fact, new_fact])
        .filter(in_checksum_range)
        .groupBy("product_id")
        .agg(checksum_diff)
    )
    changed_products = materialize(
        checksums.filter(F.col("difference") != 0).select("product_id")
    )
    changed_products = changed_products.withColumn("is_touched", F.lit(True))

    def select_rows_to_compare(df: DataFrame, alias: str) -> DataFrame:
        flagged = salted_lookup(
            df, changed_products, "product_id", "review_id", how="left"
        )
        candidates = flagged.filter(F.col("is_touched") | ~in_checksum_range)
        return candidates.select(
            "review_id", F.struct(*schemas.FACT.names).alias(alias)
        )

    joined = select_rows_to_compare(old_fact, "old").join(
        select_rows_to_compare(new_fact, "new"), "review_id", "full"
    )
    change_kind = F.when(F.col("old").isNull(), "inserted").when(
        F.col("new").isNull(), "deleted"
    )
    change_kind = change_kind.when(
        F.col("old.category_id") != F.col("new.category_id"), "moved"
    )
    changes = joined.select(
        change_kind.alias("change_kind"), F.coalesce("new", "old").alias("row")
    )
    return changes.dropna().select("change_kind", "row.*")


def read_star(spark: SparkSession, database: str = "gold") -> DataFrame:
    """Join the published fact table to its three dimensions. Review text is joined last so it is shuffled only once."""
    categories, products, reviews = (
        spark.table(f"{database}.dim_{kind}").withColumnRenamed("id", f"{kind}_id")
        for kind in ENTITY_TYPES
    )
    fact = spark.table(f"{database}.fact_product_review")
    joined = salted_lookup(fact, products, "product_id", "review_id")
    joined = salted_lookup(joined, categories, "category_id", "review_id", hot_in=fact)
    return joined.join(reviews.select("review_id", "review_text"), "review_id")
