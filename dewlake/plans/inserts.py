"""Single-table bronze loads for warehouses that append to their catalogue instead of overwriting it daily.

Product and review loads are idempotent per record: records already stored or rejected are skipped. A redelivered batch
therefore adds nothing, late-arriving records of an old batch are still loaded, and an interrupted run can be retried.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.functions.reviews import review_key_columns
from dewlake.operators.groups import first_per_key
from dewlake.operators.joins import skew_join, union_by_name
from dewlake.operators.ordering import assign_surrogate_ids, get_max_id
from dewlake.plans import records
from dewlake.plans.bronze import (
    ADDED_PART,
    is_loaded_daily,
    load_counts,
    next_review_id,
)
from dewlake.session import run_concurrently
from dewlake.sources.batches import batch_name, in_batch
from dewlake.sources.tables import Table
from dewlake.sources.warehouse import Warehouse


def _get_target_table(warehouse: Warehouse, kind: str) -> Table:
    """Return the bronze target for `kind`. Reviews use a separate partition of the table shared with the daily load."""
    table = warehouse.table(f"bronze/{kind}")
    return table.part(ADDED_PART) if kind == "review" else table


def import_bronze(warehouse: Warehouse, **tables: DataFrame) -> None:
    """Initialize bronze tables from `category`, `product` or `review` DataFrames. Raises if a table already exists."""
    _require_no_daily_catalog(warehouse)
    for kind in tables:
        if warehouse.table(f"bronze/{kind}").exists():
            raise ValueError(
                f"{warehouse.root} has a bronze {kind} table already; use another warehouse"
            )
    writes = []
    for kind, df in tables.items():
        missing_lineage_cols = {
            name: F.lit(None) for name in ("seq", "pos") if name not in df.columns
        }
        writes.append(
            partial(
                _get_target_table(warehouse, kind).replace,
                df.withColumns(missing_lineage_cols),
            )
        )
    run_concurrently(warehouse.spark, *writes)


def replace_categories(warehouse: Warehouse, scraped_categories: DataFrame) -> None:
    """Overwrite the category table with each batch in order, reassigning ids from 1.

    Each snapshot is also saved to `history/category`. All batches are validated and assigned ids in one pass.
    Reassigning ids would link existing products to the wrong categories, so once products exist only the daily load
    may replace categories.
    """
    _require_no_daily_catalog(warehouse)
    if warehouse.table("bronze/product").exists():
        raise ValueError(
            f"the products of {warehouse.root} refer to its categories; renumbering would misplace them"
        )
    validated = records.screen_categories(records.unique_records(scraped_categories))
    deduplicated = records.first_per_url(validated, "category_url", "batch_ts")
    with_ids = assign_surrogate_ids(
        deduplicated, records.RECORD_ORDER, where=records.is_accepted()
    )
    for batch_ts, first_id in sorted(
        with_ids.groupBy("batch_ts").agg(F.min("id")).collect()
    ):
        batch = in_batch(with_ids, batch_ts)
        partition_name = batch_name(batch_ts)
        snapshot = records.accepted(batch).withColumn(
            "id", F.col("id") - F.lit(first_id) + 1
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse.table("bronze/category").replace, snapshot),
            partial(
                warehouse.table("history/category").part(partition_name).replace,
                snapshot,
            ),
            partial(
                warehouse.table("rejected/category").part(partition_name).replace,
                records.rejected(batch),
            ),
        )


def insert_products(warehouse: Warehouse, scraped_products: DataFrame) -> None:
    """Insert products with new URLs. The first record per URL is kept and determines the product's category."""
    _require_no_daily_catalog(warehouse)
    bronze = warehouse.layer("bronze")
    new_records = _filter_new_records(
        warehouse, "product", records.with_position(scraped_products)
    )
    validated = records.screen_products(
        new_records, bronze.categories, hot_in=scraped_products
    )
    new_products = records.skip_existing_products(
        validated, bronze.products, hot_in=scraped_products
    )
    _append_records(
        warehouse, "product", records.first_per_url(new_products, "product_url")
    )


def append_reviews(warehouse: Warehouse, scraped_reviews: DataFrame) -> None:
    """Append reviews of existing products to the history, even if an identical review is already stored."""
    products = warehouse.table("bronze/product").read()
    new_records = _filter_new_records(warehouse, "review", scraped_reviews)
    _append_records(
        warehouse,
        "review",
        records.screen_reviews(new_records, products, hot_in=scraped_reviews),
    )


def merge_new_reviews(warehouse: Warehouse, scraped_reviews: DataFrame) -> None:
    """Insert reviews not yet in the history, keeping the earliest record per review key. Lengths are not validated.

    The anti-join uses only the history's distinct review keys, so stored review text is never shuffled.
    """
    bronze = warehouse.layer("bronze")
    new_records = _filter_new_records(warehouse, "review", scraped_reviews)
    resolved = records.resolve_product_id(
        new_records, bronze.products, hot_in=scraped_reviews
    )
    with_keys = resolved.withColumn(
        "reason", records.lacks_parent("product")
    ).withColumns(
        {
            "identity": F.when(records.is_accepted(), F.struct(*review_key_columns())),
            "alone": F.when(~records.is_accepted(), F.struct(*records.RECORD_ORDER)),
        }
    )
    deduplicated = first_per_key(with_keys, ["identity", "alone"], records.RECORD_ORDER)
    existing_keys = bronze.reviews.select(
        F.struct(*review_key_columns()).alias("identity")
    ).distinct()
    _append_records(
        warehouse,
        "review",
        skew_join(deduplicated, existing_keys, "identity", how="left_anti"),
    )


def read_loaded_rows(warehouse: Warehouse, kind: str) -> DataFrame:
    """Read the bronze products or reviews loaded from scraped records, excluding imported rows."""
    df = warehouse.table(f"bronze/{kind}").read()
    return df.filter(F.col("seq").isNotNull()).withColumn(
        "batch_ts", F.col("created_at")
    )


def _require_no_daily_catalog(warehouse: Warehouse) -> None:
    """Raise if the daily load manages the catalogue, since ids assigned here would collide with its ids."""
    if is_loaded_daily(warehouse):
        raise ValueError(
            f"the catalogue of {warehouse.root} is kept by the daily load; only reviews can be added"
        )


def _filter_new_records(
    warehouse: Warehouse, kind: str, incoming: DataFrame
) -> DataFrame:
    """Return incoming records that are not already stored or rejected. The lookup skips row groups of older records.

    If the warehouse is loaded daily, batches that the daily load has not finished are left for it to process.
    """
    if is_loaded_daily(warehouse):
        incoming = skew_join(
            incoming,
            load_counts(warehouse).select("batch_ts"),
            "batch_ts",
            how="left_semi",
        )
    processed = union_by_name(
        [read_loaded_rows(warehouse, kind), warehouse.table(f"rejected/{kind}").read()]
    )
    recent_keys = processed.filter(
        F.col("seq") >= incoming.agg(F.min("seq")).scalar()
    ).select(*records.RECORD_ORDER)
    return records.unique_records(incoming).join(
        recent_keys, list(records.RECORD_ORDER), "left_anti"
    )


def _append_records(warehouse: Warehouse, kind: str, validated: DataFrame) -> None:
    """Append accepted records to bronze with the next available ids, and the rest to the rejected table."""
    next_id = (
        next_review_id(warehouse)
        if kind == "review"
        else get_max_id(_get_target_table(warehouse, kind).read()) + 1
    )
    with_ids = assign_surrogate_ids(
        validated, records.RECORD_ORDER, next_id, records.is_accepted()
    )
    run_concurrently(
        warehouse.spark,
        partial(_get_target_table(warehouse, kind).append, records.accepted(with_ids)),
        partial(
            warehouse.table(f"rejected/{kind}").part(ADDED_PART).append,
            records.rejected(with_ids),
        ),
    )
