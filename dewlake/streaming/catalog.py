"""Streaming jobs over scraped products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dewlake.functions.catalog import listed_rating, price_amount
from dewlake.operators.groups import last_per_key
from dewlake.plans.silver import fill_product_names
from dewlake.sources.tables import MergeOnReadTable, conform_columns
from dewlake.sources.warehouse import Warehouse
from dewlake.streaming.runner import create_foreach_batch_writer


def _get_latest_per_url(rows: DataFrame) -> DataFrame:
    """Return each URL's lowest-`seq` row from its latest batch, with the earliest `first_seen` across batches."""
    return last_per_key(
        rows,
        ["product_url"],
        ["batch_ts", F.bitwise_not("seq")],
        first_seen=F.min("first_seen"),
    )


def get_live_catalog_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table maintained by `latest_catalog`."""
    return MergeOnReadTable(
        warehouse.swapped_table("live/catalog"), _get_latest_per_url
    )


def latest_catalog(
    scraped_products: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert cleaned products into `live/catalog`, keeping the first record of the latest batch for each URL.

    A micro-batch only appends its own rows. They are merged by `batch_ts` rather than arrival order, so late records,
    duplicates and retried micro-batches cannot overwrite newer data.
    """
    catalog = get_live_catalog_table(warehouse)
    cleaned = fill_product_names(
        scraped_products.dropna(subset="product_url")
    ).withColumns(
        {
            "rating": listed_rating(F.col("rating")),
            "price": price_amount(F.col("price")),
            "first_seen": F.col("batch_ts"),
        }
    )
    updates = conform_columns(cleaned, catalog.versions.schema)
    return create_foreach_batch_writer(
        updates,
        warehouse,
        "latest_catalog",
        lambda rows, batch_id: catalog.add(_get_latest_per_url(rows)),
    )
