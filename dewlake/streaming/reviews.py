"""Streaming jobs over scraped and bronze reviews.

Jobs that need the product catalog snapshot it at startup; restart them after it is replaced.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dewlake.functions.reviews import review_key_columns
from dewlake.operators.joins import salted_lookup
from dewlake.plans import records
from dewlake.plans.gold import join_reviews_to_products
from dewlake.plans.silver import clean_review_fields, clean_reviews
from dewlake.reports.products import DEFAULT_TOP_K
from dewlake.reports.totals import aggregate_measures, with_averages
from dewlake.session import run_concurrently
from dewlake.sources.scratch import materialize, short_lived
from dewlake.sources.tables import conform_columns
from dewlake.sources.warehouse import Warehouse
from dewlake.streaming.dedup import drop_repeats
from dewlake.streaming.leaderboard import Leaderboard
from dewlake.streaming.runner import create_foreach_batch_writer


def review_intake(
    scraped_reviews: DataFrame, bronze_products: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Deduplicate and clean scraped reviews, look up their product IDs, and append them to `live/reviews`.

    Records with no matching product go to `live/rejected_reviews`. Each micro-batch is staged in `live/received_reviews`
    before the lookup, because a skewed product key can be split only in a join outside a stateful stream.
    """
    product_ids = materialize(records.ids_by_url(bronze_products, "product"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_table = warehouse.table("live/received_reviews").part(batch_id)
        staging_table.replace(batch_df)
        joined = salted_lookup(
            staging_table.read(), product_ids, "product_url", "seq", how="left"
        )
        validated = joined.withColumn("reason", records.lacks_parent("product"))
        cleaned = clean_review_fields(records.accepted(validated))
        run_concurrently(
            warehouse.spark,
            partial(warehouse.table("live/reviews").part(batch_id).replace, cleaned),
            partial(
                warehouse.table("live/rejected_reviews").part(batch_id).replace,
                records.rejected(validated),
            ),
        )

    return create_foreach_batch_writer(
        drop_repeats(scraped_reviews, ["seq"]), warehouse, "review_intake", write_batch
    )


def distinct_reviews(
    bronze_reviews: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append each review to `live/distinct_reviews` when it is first seen. The state holds digests, not texts."""
    dedup_keys = bronze_reviews.select(*review_key_columns()).columns
    keyed = bronze_reviews.select(
        *review_key_columns(), "review_text", bronze_reviews["id"].alias("review_id")
    )
    return _create_append_writer(
        drop_repeats(keyed, dedup_keys), warehouse, "distinct_reviews"
    )


def fact_reviews(
    bronze_reviews: DataFrame, shelved_products: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append the fact row of each arriving review to `live/fact_product_review`. It keeps no state."""
    facts = join_reviews_to_products(
        clean_reviews(bronze_reviews), _build_category_lookup(shelved_products)
    )
    return _create_append_writer(facts, warehouse, "fact_product_review")


def daily_review_counts(
    bronze_reviews: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Keep `live/daily_review_counts` current. State and table have one row per review date and platform."""
    table = warehouse.swapped_table("live/daily_review_counts")
    counts = with_averages(
        aggregate_measures(
            clean_reviews(bronze_reviews).dropna(subset="review_date"),
            "review_date",
            "platform",
        )
    )
    writer = create_foreach_batch_writer(
        counts,
        warehouse,
        "daily_review_counts",
        lambda batch_df, batch_id: table.replace(batch_df),
    )
    return writer.outputMode("complete")


def top_products(
    bronze_reviews: DataFrame,
    shelved_products: DataFrame,
    warehouse: Warehouse,
    k: int = DEFAULT_TOP_K,
) -> DataStreamWriter:
    """Maintain the `k` highest-rated products per category in `live/top_products`.

    State holds totals for every product, because a drop in one average can move any other product into the top `k`.
    Each micro-batch emits only the totals it changed; see `leaderboard.Leaderboard`.
    """
    leaderboard = Leaderboard(warehouse, k)
    categories = _build_category_lookup(shelved_products)

    def update_leaderboard(changed_totals: DataFrame, batch_id: int) -> None:
        with short_lived(warehouse.spark):
            leaderboard.update(
                materialize(
                    with_averages(materialize(changed_totals)).join(
                        categories, "product_id"
                    )
                )
            )

    totals = aggregate_measures(clean_reviews(bronze_reviews), "product_id")
    return create_foreach_batch_writer(
        totals, warehouse, "top_products", update_leaderboard
    ).outputMode("update")


def _build_category_lookup(shelved_products: DataFrame) -> DataFrame:
    """Materialize the product-to-category lookup so the catalog is not cleaned again for every micro-batch."""
    return materialize(shelved_products.select("product_id", "category_id"))


def _create_append_writer(
    df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Create a Parquet file sink writer. The sink's metadata log hides files from uncommitted micro-batches."""
    table = warehouse.table(f"live/{name}")
    writer = conform_columns(df, table.schema).writeStream.format("parquet")
    return writer.options(
        path=table.path, checkpointLocation=warehouse.checkpoint(name)
    )
