"""Table maintenance operations equivalent to SQL DELETE, MERGE and partitioned INSERT."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewlake.layer import Layer
from dewlake.operators.groups import first_per_key, last_per_key
from dewlake.operators.joins import skew_join, salted_lookup
from dewlake.operators.ordering import assign_surrogate_ids, get_max_id
from dewlake.plans.inserts import import_bronze
from dewlake.plans.silver import load_date
from dewlake.sources import scratch
from dewlake.sources.batches import Batches
from dewlake.sources.tables import MergeOnReadTable
from dewlake.sources.warehouse import Warehouse

MERGED_VALUES = ("rating", "reviews", "price")


def exclude_categories(layer: Layer, condition: Column) -> Layer:
    """Return the layer without the categories matching `condition`, their products and those products' reviews.

    Rows whose parent was already null or missing are kept, along with their children.
    """
    excluded_categories = layer.categories.filter(condition).select(
        F.col("id").alias("category_id")
    )
    excluded_products = skew_join(
        layer.products, excluded_categories, "category_id", how="left_semi"
    )
    excluded_product_ids = excluded_products.select(F.col("id").alias("product_id"))
    return Layer(
        layer.categories.filter(~condition.eqNullSafe(True)),
        skew_join(layer.products, excluded_categories, "category_id", how="left_anti"),
        salted_lookup(
            layer.reviews, excluded_product_ids, "product_id", "id", how="left_anti"
        ),
    )


def cascade_delete(bronze: Layer, url_part: str, target: Warehouse) -> None:
    """Write bronze to `target`, excluding categories whose URL contains `url_part` and their products and reviews.

    The source is not modified, so the result can be inspected or discarded before cutover. If the source is
    maintained by the daily load, use `bronze.hand_over` to continue loading into `target`.
    """
    import_bronze(
        target,
        **exclude_categories(
            bronze, F.col("category_url").contains(url_part)
        ).by_kind(),
    )


def append_review_history(warehouse: Warehouse, bronze_reviews: DataFrame) -> None:
    """Add reviews to `history/review`, which is partitioned by load date.

    Only the partitions of the incoming dates are read, and only for their ids; rows found there are not added again.
    No file is ever rewritten. Rows are regrouped so that a date gets few files, while a very large date is still split.
    """
    history = warehouse.table("history/review")
    incoming = bronze_reviews.withColumn("load_date", load_date())
    if history.exists():
        dates = [
            row.load_date for row in incoming.select("load_date").distinct().collect()
        ]
        partition_filter = F.col("load_date").isin(dates) | (
            F.col("load_date").isNull() & F.lit(None in dates)
        )
        incoming = incoming.join(
            history.read().filter(partition_filter).select("id"), "id", "left_anti"
        )
    history.append(incoming.hint("rebalance", "load_date"), partition_by="load_date")


def build_daily_catalogs(scraped_products: DataFrame) -> DataFrame:
    """Build a catalog snapshot per batch, keeping the first record for each product URL."""
    return first_per_key(
        scraped_products.filter(F.col("product_url").isNotNull()),
        ["product_url", "batch_ts"],
        ["seq"],
    )


def catalog_history(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table of latest values for every URL ever listed, maintained by `upsert_catalog` outside the layers."""
    versions = warehouse.swapped_table("history/catalog")
    return MergeOnReadTable(
        versions,
        lambda df: last_per_key(df, ["product_url"], [_version_sort_key("updated_at")]),
    )


def upsert_catalog(
    warehouse: Warehouse, bronze_products: DataFrame, scraped_products: DataFrame
) -> None:
    """Upsert scraped ratings, review counts and prices into `history/catalog`, which is seeded from `bronze_products`.

    Existing URLs keep their ids so that old reviews still reference them; new URLs get ids above those in
    `bronze_products`. Existing ids are looked up once for all batches, then each batch appends only the rows it changes.
    The record with the lowest `seq` in the latest batch takes precedence, regardless of arrival order or replays.
    """
    catalog = catalog_history(warehouse)
    if not catalog.versions.exists():
        seed_products = first_per_key(
            bronze_products.filter(F.col("product_url").isNotNull()),
            ["product_url"],
            ["id"],
        )
        metadata_exprs = (
            "id AS stored_id",
            "'untouched' AS status",
            "created_at AS updated_at",
            "NULL AS seq",
        )
        catalog.add(seed_products.selectExpr("*", *metadata_exprs))
    with scratch.short_lived(warehouse.spark):
        incoming = build_daily_catalogs(
            scraped_products.select("product_url", "batch_ts", "seq", *MERGED_VALUES)
        )
        updates = Batches(
            _get_catalog_updates(
                catalog.versions.read(),
                scratch.materialize(incoming),
                get_max_id(bronze_products),
            )
        )
        for batch_ts in updates.times:
            catalog.add(*updates.rows(batch_ts))


def _version_sort_key(timestamp_col: str) -> Column:
    """Return the sort key for catalog row versions. Scraped versions sort after the seed row, which has no `seq`."""
    return F.expr(
        f"struct(seq IS NOT NULL AS scraped, {timestamp_col} AS batch, ~seq AS turn)"
    )


def _get_catalog_updates(
    versions: DataFrame, incoming: DataFrame, max_bronze_id: int
) -> DataFrame:
    """Return the `incoming` records that are new or supersede their URL's stored version, as catalog rows."""
    existing = versions.join(incoming, "product_url", "left_semi").groupBy(
        "product_url", "id", "stored_id"
    )
    existing = existing.agg(
        F.max(_version_sort_key("updated_at")).alias("held")
    ).withColumnRenamed("id", "known_id")
    urls = incoming.groupBy("product_url").agg(
        F.min(F.struct("batch_ts", "seq")).alias("debut")
    )
    urls = urls.join(existing, "product_url", "left")
    next_id = max(get_max_id(versions), max_bronze_id) + 1
    url_ids = assign_surrogate_ids(urls, ["debut"], next_id, F.col("known_id").isNull())
    updates = incoming.join(url_ids, "product_url").filter(
        F.col("held").isNull() | (_version_sort_key("batch_ts") > F.col("held"))
    )
    status = F.when(F.col("stored_id").isNull(), "inserted").otherwise("matched")
    return scratch.materialize(
        updates.withColumns(
            {
                "id": F.coalesce("known_id", "id"),
                "status": status,
                "updated_at": F.col("batch_ts"),
            }
        )
    )
