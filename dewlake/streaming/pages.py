"""Streaming jobs over fetched pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dewlake.operators.joins import salted_lookup, union_by_name
from dewlake.plans import extract
from dewlake.session import run_concurrently
from dewlake.sources import scratch
from dewlake.sources.warehouse import Warehouse
from dewlake.streaming.runner import create_foreach_batch_writer


def review_cards(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the review cards of every fetch to `live/review_cards`, and malformed ones to `live/malformed_cards`."""

    def write_batch(cards: DataFrame, batch_id: int) -> None:
        malformed = F.col("malformed")
        outputs = {
            "live/review_cards": cards.filter(~malformed),
            "live/malformed_cards": cards.filter(malformed),
        }
        cards.persist()
        try:
            writes = (
                partial(warehouse.table(name).part(batch_id).replace, df)
                for name, df in outputs.items()
            )
            run_concurrently(warehouse.spark, *writes)
        finally:
            cards.unpersist()

    return create_foreach_batch_writer(
        extract.review_cards(extract.parse_pages(pages, "reviews")),
        warehouse,
        "review_cards",
        write_batch,
    )


def card_prices(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append every pair of a product card and a price page of the same crawl and URL to `live/priced_cards`.

    Either page may come first, however late, so both sides are kept for good. They wait in tables and not in a
    stream-stream join, which would pin each URL to one task: a join of tables splits a much-fetched URL. The tables
    have a folder per day, and a micro-batch reads only its own days. A pair is written with whichever half comes last.
    """
    cards = warehouse.table("live/cards")
    prices = warehouse.table("live/prices")

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.short_lived(warehouse.spark):
            parsed = scratch.materialize(batch_df)
            day = F.to_date("batch_ts").alias("crawl_day")
            days = [row.crawl_day for row in parsed.select(day).distinct().collect()]
            join_inputs = [
                (
                    cards,
                    extract.get_product_cards(parsed)
                    .withColumnRenamed("seq", "listing_seq")
                    .select("*", day),
                ),
                (
                    prices,
                    extract.get_product_prices(parsed)
                    .withColumnRenamed("seq", "price_seq")
                    .select("*", day),
                ),
            ]
            writes = (
                partial(table.replace_partitioned_part, batch_id, df, "crawl_day")
                for table, df in join_inputs
            )
            run_concurrently(warehouse.spark, *writes)
        day_cards = cards.read_partitions("crawl_day", days)
        day_prices = prices.read_partitions("crawl_day", days)
        is_new = F.col("part") == batch_id
        join_keys = ["crawl_day", "batch_ts", "product_url"]
        join_pairs = [
            (day_cards.filter(is_new), day_prices),
            (day_cards.filter(~is_new), day_prices.filter(is_new)),
        ]
        joined = (
            salted_lookup(left, right.drop("part"), join_keys, "listing_seq")
            for left, right in join_pairs
        )
        warehouse.table("live/priced_cards").part(batch_id).replace(
            union_by_name(joined)
        )

    parsed = extract.parse_pages(
        pages, "listing", "product", fields=["product_cards", "price"]
    )
    return create_foreach_batch_writer(parsed, warehouse, "card_prices", join_batch)
