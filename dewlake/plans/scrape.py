"""Extract records from crawls: deduplicate fetches, join prices to cards and truncate reviews at the first error.

Pages are parsed before any shuffle, so only extracted values cross the network, never the raw HTML.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewlake.functions import urls
from dewlake.functions.catalog import NO_PRICE
from dewlake.layer import Layer
from dewlake.operators.groups import last_per_key
from dewlake.operators.joins import skew_join
from dewlake.plans import extract
from dewlake.schemas import PAGE_CONTENT
from dewlake.sources.scratch import materialize


def get_latest_fetches(parsed: DataFrame, kind: str) -> DataFrame:
    """Return the latest fetch per URL and crawl for the given page kind, even if that fetch failed."""
    return last_per_key(
        extract.filter_by_page_kind(parsed, kind),
        ["url", "batch_ts", "page_kind"],
        ["seq"],
    )


def attach_price(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each card to the price on its product's latest page in the same crawl. No cards are added or dropped."""
    latest_prices = prices.groupBy("batch_ts", "product_url").agg(
        F.max_by("price", "seq").alias("price")
    )
    priced_cards = skew_join(
        cards, latest_prices, "batch_ts", "product_url", how="left"
    )
    return priced_cards.select(
        *cards.columns, F.coalesce("price", F.lit(NO_PRICE)).alias("price")
    )


class ReviewScrapeResult(NamedTuple):
    """The retained reviews, plus one stop record for each product whose reviews were truncated at an error."""

    reviews: DataFrame
    stops: DataFrame


def truncate_at_first_error(parsed: DataFrame) -> ReviewScrapeResult:
    """Read each product's review pages in order, up to its first malformed card or page without cards.

    The stop is the minimum over a product's faulty pages, joined back to all of them. Unlike a running window, this
    spreads a product with any number of pages over many tasks. All of it is settled on an outline of the pages, which
    the texts join once at the end. `parsed` is so read twice; it should be a stored table.
    """
    first_malformed_pos = F.array_position(
        F.transform("review_cards", extract.is_malformed), True
    ).cast("int")
    metadata = parsed.withColumn(
        "card_pos", F.nullif(first_malformed_pos, F.lit(0))
    ).select(
        *("seq", "batch_ts", "url", "page_kind", "parent_url", "page_no", "card_pos"),
        F.coalesce(F.col("card_pos") - 1, F.size("review_cards")).alias("sound_cards"),
    )
    sort_key = F.struct(F.col("page_no").isNull().alias("unnumbered"), "page_no", "seq")
    pages = get_latest_fetches(metadata, "reviews").withColumns(
        {"product": F.struct("batch_ts", "parent_url"), "turn": sort_key}
    )
    error_pages = pages.filter(
        F.col("card_pos").isNotNull() | (F.col("sound_cards") == 0)
    )
    cutoffs = error_pages.groupBy("product").agg(F.min("turn").alias("last_turn"))
    is_within_cutoff = F.col("last_turn").isNull() | (
        F.col("turn") <= F.col("last_turn")
    )
    retained = (
        skew_join(pages, cutoffs, "product", how="left")
        .filter(is_within_cutoff)
        .drop("product")
    )
    retained = materialize(
        retained.withColumn("is_stop", F.expr("turn = last_turn")).drop(
            "turn", "last_turn"
        )
    )

    review_pages = parsed.join(
        retained.select("seq", "batch_ts", "sound_cards"), ["seq", "batch_ts"]
    )
    reviews = extract.review_cards(
        review_pages.withColumn(
            "review_cards", F.slice("review_cards", 1, F.col("sound_cards"))
        )
    )
    reason = (
        F.when(F.col("card_pos").isNull(), "page without cards")
        .otherwise("malformed card")
        .alias("reason")
    )
    stops = retained.filter("is_stop").withColumnRenamed("parent_url", "product_url")
    return ReviewScrapeResult(
        reviews.drop("malformed"),
        stops.select(
            "batch_ts", "product_url", "page_no", "seq", "card_pos", "url", reason
        ),
    )


def scrape_categories(pages: DataFrame) -> DataFrame:
    """Extract each crawl's category links, including duplicates."""
    return extract.get_category_links(
        get_latest_fetches(extract.parse_pages(pages, "landing"), "landing")
    )


def scrape_products(pages: DataFrame) -> DataFrame:
    """Extract each crawl's product cards and prices as raw text."""
    listings = extract.parse_pages(pages, "listing", fields=["product_cards"])
    return _get_cards_with_prices(
        listings, extract.parse_pages(pages, "product", fields=["price"])
    )


def scrape_reviews(pages: DataFrame) -> ReviewScrapeResult:
    """Extract each crawl's reviews. An error affects only the product and crawl in which it occurs."""
    return truncate_at_first_error(
        materialize(extract.parse_pages(pages, "reviews", fields=["review_cards"]))
    )


def scrape(parsed: DataFrame) -> tuple[Layer, DataFrame]:
    """Return all records in the materialized `parsed` pages, with their on-page position `pos`, and the review stops."""

    def select_content_field(field: str) -> DataFrame:
        return parsed.drop(*(name for name in PAGE_CONTENT.names if name != field))

    reviews, stops = truncate_at_first_error(parsed)
    records = Layer(
        extract.get_category_links(
            get_latest_fetches(select_content_field("links"), "landing")
        ).withColumnRenamed("link_pos", "pos"),
        _get_cards_with_prices(
            select_content_field("product_cards"), select_content_field("price")
        ).withColumnRenamed("card_pos", "pos"),
        reviews.withColumnRenamed("card_pos", "pos").drop("page_no"),
    )
    return records, stops


def _get_cards_with_prices(listings: DataFrame, product_pages: DataFrame) -> DataFrame:
    cards = extract.get_product_cards(get_latest_fetches(listings, "listing"))
    return attach_price(
        cards, extract.get_product_prices(get_latest_fetches(product_pages, "product"))
    )


def _build_page_urls(
    df: DataFrame,
    url_col: str,
    build_url: Callable[[Column, Column], Column],
    max_page: int,
) -> DataFrame:
    if max_page < 1:
        raise ValueError(f"max_page must be at least 1, not {max_page}")
    base_urls = df.select(url_col).filter(F.col(url_col).isNotNull()).distinct()
    pages = base_urls.withColumn(
        "page_no", F.explode(F.sequence(F.lit(1), F.lit(max_page)))
    )
    return pages.withColumn("url", build_url(F.col(url_col), F.col("page_no")))


def build_listing_page_urls(categories: DataFrame, max_page: int = 1) -> DataFrame:
    """Build the listing URLs to fetch next: pages 1 to `max_page` for each distinct category URL."""
    return _build_page_urls(categories, "category_url", urls.listing_url, max_page)


def build_review_page_urls(products: DataFrame, max_page: int = 1) -> DataFrame:
    """Build the review URLs to fetch next: pages 1 to `max_page` for each distinct product URL."""
    return _build_page_urls(products, "product_url", urls.reviews_url, max_page)
