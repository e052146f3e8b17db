"""Crawl health and crawl frontier reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewlake.functions import urls
from dewlake.functions.catalog import NO_PRICE
from dewlake.operators.joins import union_by_name
from dewlake.plans import extract, scrape


def _is_failed_fetch() -> Column:
    return F.coalesce("html", F.lit("")) == ""


def get_crawl_frontier(pages: DataFrame) -> DataFrame:
    """Return the linked URLs (first pages only) that each crawl has not fetched successfully, with attempt counts.

    Only landing and listing pages are parsed; the others are just checked for a non-empty response.
    """
    first_page = F.lit(1)
    categories = scrape.scrape_categories(pages)
    listings = extract.parse_pages(pages, "listing", fields=["product_cards"])
    cards = extract.get_product_cards(scrape.get_latest_fetches(listings, "listing"))
    link_dfs = [
        categories.select(
            "batch_ts",
            urls.listing_url(F.col("category_url"), first_page).alias("listing"),
        ),
        cards.select(
            "batch_ts",
            F.col("product_url").alias("product"),
            urls.reviews_url(F.col("product_url"), first_page).alias("reviews"),
        ),
    ]
    expected_urls = (
        union_by_name(
            df.unpivot("batch_ts", None, "page_kind", "url") for df in link_dfs
        )
        .dropna()
        .distinct()
    )
    fetch_attempts = pages.groupBy("batch_ts", "url").agg(
        F.count("*").alias("attempts"), F.bool_or(~_is_failed_fetch()).alias("done")
    )
    return (
        expected_urls.join(fetch_attempts, ["batch_ts", "url"], "left")
        .filter(~F.col("done").eqNullSafe(True))
        .select(
            "batch_ts",
            "page_kind",
            "url",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
        )
    )


def summarize_crawl_health(pages: DataFrame) -> DataFrame:
    """Count fetches, failures, pages without records, and extracted records per crawl and page kind.

    A spike in pages without records (`barren`) or malformed cards is the first sign that the site's markup changed.
    """
    array_sizes = (
        F.array_size(name) for name in ("links", "product_cards", "review_cards")
    )
    record_count = F.coalesce(
        *array_sizes, (F.col("price") != NO_PRICE).cast("int"), F.lit(0)
    )
    malformed_count = F.coalesce(
        F.array_size(F.filter("review_cards", extract.is_malformed)), F.lit(0)
    )
    return (
        extract.parse_pages(pages, failed=_is_failed_fetch())
        .groupBy("batch_ts", "page_kind")
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct("url").alias("distinct_urls"),
            F.count_if("failed").alias("failed"),
            F.count_if(~F.col("failed") & (record_count == 0)).alias("barren"),
            F.sum(record_count).alias("records"),
            F.sum(malformed_count).alias("malformed"),
        )
    )
