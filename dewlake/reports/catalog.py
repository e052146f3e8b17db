"""Reports on data that the daily catalog overwrite would lose: changes, price history and secondary categories.

Records are first deduplicated by product and batch, so a product's window partition has at most one row per day.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewlake.functions.catalog import price_amount
from dewlake.operators.joins import skew_join, salted_lookup
from dewlake.plans.maintenance import build_daily_catalogs
from dewlake.plans.records import stamp_batch
from dewlake.plans.silver import clean_review_fields
from dewlake.schemas import TIMESTAMP, columns
from dewlake.sources.batches import Batches
from dewlake.sources.scratch import materialize


def _build_run_calendar(scraped: DataFrame) -> DataFrame:
    """Return one row per daily run, with its `batch_ts` and those of the previous and next runs."""
    run_times = pa.array([None, *Batches(scraped).times, None], pa.timestamp("us"))
    calendar = pa.table(
        {
            "batch_ts": run_times[1:-1],
            "run_before": run_times[:-2],
            "run_after": run_times[2:],
        }
    )
    return scraped.sparkSession.createDataFrame(
        calendar, columns(**dict.fromkeys(calendar.column_names, TIMESTAMP))
    )


def detect_catalog_changes(scraped_products: DataFrame) -> DataFrame:
    """Return the products added, removed or changed (raw price or rating) in each batch relative to the previous one."""
    catalogs = build_daily_catalogs(
        scraped_products.select("product_url", "batch_ts", "seq", "price", "rating")
    )
    product_window = Window.partitionBy("product_url").orderBy("batch_ts")
    tracked_values = F.struct("price", "rating")
    in_previous_batch = F.lag("batch_ts").over(product_window) == F.col("run_before")
    compared = skew_join(
        catalogs, _build_run_calendar(scraped_products), "batch_ts"
    ).withColumns(
        {
            "shown_before": F.when(
                in_previous_batch, F.lag(tracked_values).over(product_window)
            ),
            "stays": F.lead("batch_ts")
            .over(product_window)
            .eqNullSafe(F.col("run_after")),
        }
    )
    upsert_event = F.when(
        F.col("run_before").isNotNull()
        & ~tracked_values.eqNullSafe(F.col("shown_before")),
        F.struct(
            "batch_ts", F.col("shown_before").alias("old"), tracked_values.alias("new")
        ),
    )
    delete_event = F.when(
        ~F.col("stays"),
        F.struct(
            F.col("run_after").alias("batch_ts"),
            tracked_values.alias("old"),
            F.lit(None).alias("new"),
        ),
    )
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    value_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ("price", "rating")
        for side in ("old", "new")
    )
    changes = compared.select(
        "product_url", F.inline(F.array_compact(F.array(upsert_event, delete_event)))
    )
    return changes.select(
        "batch_ts", "product_url", change_kind.alias("change_kind"), *value_cols
    )


def build_product_price_history(scraped_products: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history. A batch without a parseable price does not close a period."""
    catalogs = build_daily_catalogs(
        scraped_products.select("product_url", "batch_ts", "seq", "price")
    )
    priced_products = catalogs.withColumn("price", price_amount(F.col("price"))).filter(
        F.col("price").isNotNull()
    )
    product_window = Window.partitionBy("product_url").orderBy("batch_ts")
    period_starts = priced_products.withColumns(
        {
            "previous_price": F.lag("price").over(product_window),
            "nth": F.row_number().over(product_window),
            "of": F.count("*").over(
                product_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    ).filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    return period_starts.select(
        "product_url",
        F.col("batch_ts").alias("valid_from"),
        F.lead("batch_ts").over(product_window).alias("valid_to"),
        "price",
        "previous_price",
        (
            F.coalesce(F.lead("nth").over(product_window), F.col("of") + 1)
            - F.col("nth")
        ).alias("sightings"),
    )


def join_price_as_of_review(
    scraped_products: DataFrame, scraped_reviews: DataFrame
) -> DataFrame:
    """Return each scraped review with the price effective on its date, that price's start time, and the latest price.

    This is an as-of join. A product has at most one period per daily run, so its periods are collected into a small
    array. Searching that array avoids both a join fan-out and a sort of the product's reviews.
    """
    periods = F.sort_array(
        F.collect_list(F.struct("valid_from", "price")), asc=False
    ).alias("periods")
    price_histories = materialize(
        build_product_price_history(scraped_products)
        .groupBy("product_url")
        .agg(periods)
    )
    reviews = clean_review_fields(stamp_batch(scraped_reviews)).select(
        "seq", "product_url", "rating", "review_date"
    )
    effective_period = F.get(
        F.filter(
            "periods",
            lambda period: F.to_date(period["valid_from"]) <= F.col("review_date"),
        ),
        0,
    )
    return salted_lookup(
        reviews.distinct(),
        price_histories,
        "product_url",
        "seq",
        "left",
        hot_in=scraped_reviews,
    ).select(
        *reviews.columns,
        effective_period["price"].alias("price"),
        effective_period["valid_from"].alias("price_since"),
        F.get("periods", 0)["price"].alias("latest_price"),
    )


def build_product_category_bridge(scraped_products: DataFrame) -> DataFrame:
    """Build the product-category bridge table. The primary category is the first seen, and is the one a load stores."""
    listings = scraped_products.dropna(subset=["product_url", "category_url"])
    pairs = listings.groupBy("product_url", "category_url").agg(
        F.min("batch_ts").alias("first_seen"),
        F.max("batch_ts").alias("last_seen"),
        F.count_distinct("batch_ts").alias("batch_count"),
    )
    products = listings.groupBy("product_url").agg(
        F.min_by("category_url", F.struct("batch_ts", "seq")).alias("primary_url"),
        F.count_distinct("category_url").alias("category_count"),
    )
    is_primary = (F.col("category_url") == F.col("primary_url")).alias("is_primary")
    return skew_join(pairs, products, "product_url").select(
        *pairs.columns, is_primary, "category_count"
    )
