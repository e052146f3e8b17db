"""Extract records from fetched pages, processing each fetch independently.

`parse_pages` is the only step that runs Python on the executors; the others consume its output. No step shuffles, so
all of them also work on streaming DataFrames. Rules that span multiple fetches are in `plans.scrape`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dewlake.functions import cards, markup
from dewlake.functions.catalog import NO_PRICE
from dewlake.functions.reviews import classify_recommendation
from dewlake.schemas import PAGE_CONTENT, REVIEW_FIELDS, columns

# Pickle the parser modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(cards)
cloudpickle.register_pickle_by_value(markup)

REQUIRED_REVIEW_FIELDS = (
    "reviewer_name",
    "reviewer_age",
    "review_text",
    "usage_period",
    "purchase_point",
    "review_date",
)
_HTML_CHUNK_SIZE = 256


def parse_pages(
    pages: DataFrame, *kinds: str, fields: Sequence[str] = (), **carried: Column
) -> DataFrame:
    """Parse HTML into `PAGE_CONTENT` fields, returning one row per fetch of the given kinds (all by default).

    Each page kind populates its own fields and leaves the rest null. Filters are not pushed down through this step, so
    filter `pages` beforehand, and pass `fields` if only some are needed. `carried` defines extra columns to compute
    from the input and pass through to the output.
    """
    filtered = pages.where(F.col("page_kind").isin(*kinds)) if kinds else pages
    extra_cols = (value.alias(name) for name, value in carried.items())
    filtered = filtered.select(
        "seq",
        "batch_ts",
        "url",
        "page_kind",
        "parent_url",
        "page_no",
        "html",
        *extra_cols,
    )
    content_schema = StructType(
        [PAGE_CONTENT[name] for name in fields or PAGE_CONTENT.names]
    )
    schema = columns(filtered.drop("html").schema, content=content_schema)
    parsed = _split_into_chunks(filtered).mapInArrow(
        partial(cards.read_pieces, to_arrow_type(content_schema)), schema
    )
    return parsed.select("*", "content.*").drop("content")


def _split_into_chunks(pages: DataFrame) -> DataFrame:
    """Split each page into one row per HTML chunk (`piece`), followed by a row with only its other columns (`page`).

    Spark sends Python 10,000 rows per Arrow batch, so chunking limits a batch to a few megabytes regardless of page
    size. Configuring smaller batches would affect the whole session. Row order must be preserved until parsing.
    """
    chunks = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(f"(?s).{{1,{_HTML_CHUNK_SIZE}}}"), 0
    )
    metadata_cols = pages.drop("html").columns
    exploded = pages.select(
        F.struct(*metadata_cols).alias("page"),
        F.explode(F.array_append(chunks, None)).alias("piece"),
    )
    return exploded.withColumn("page", F.when(F.col("piece").isNull(), F.col("page")))


def filter_by_page_kind(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.where(F.col("page_kind") == kind)


def _explode_records(
    pages: DataFrame, array_col: str, position_col: str, *page_cols: Column | str
) -> DataFrame:
    """Explode `array_col` into one `record` struct per row, with its 1-based position on the page."""
    exploded = pages.select(
        "seq",
        "batch_ts",
        *page_cols,
        F.posexplode(array_col).alias(position_col, "record"),
    )
    return exploded.withColumn(position_col, F.col(position_col) + 1)


def get_category_links(parsed: DataFrame) -> DataFrame:
    """Return one row per category link on each landing page."""
    links = _explode_records(
        filter_by_page_kind(parsed, "landing"), "links", "link_pos"
    )
    return links.select("seq", "link_pos", "batch_ts", "record.*")


def get_product_cards(parsed: DataFrame) -> DataFrame:
    """Return one row per product card on each listing page, with its category URL."""
    exploded = _explode_records(
        filter_by_page_kind(parsed, "listing"),
        "product_cards",
        "card_pos",
        "parent_url",
    )
    return exploded.select(
        "seq",
        "card_pos",
        "batch_ts",
        "record.*",
        F.col("parent_url").alias("category_url"),
    )


def get_listing_pagination(parsed: DataFrame) -> DataFrame:
    """Return the page number and `has_more` flag of each listing page."""
    return filter_by_page_kind(parsed, "listing").select(
        "seq", "url", "page_no", "has_more"
    )


def get_product_prices(parsed: DataFrame) -> DataFrame:
    """Return the price text of each product page, or `NO_PRICE` if it is missing."""
    price = F.coalesce("price", F.lit(NO_PRICE)).alias("price")
    return filter_by_page_kind(parsed, "product").select(
        "seq", "batch_ts", F.col("parent_url").alias("product_url"), price
    )


def is_malformed(card: Column) -> Column:
    """Check whether a review card is missing a required element. An empty element counts as present."""
    return F.greatest(
        ~card["has_profile"],
        *(card[field].isNull() for field in REQUIRED_REVIEW_FIELDS),
    )


def review_cards(parsed: DataFrame) -> DataFrame:
    """Return one row per card on each reviews page. Malformed cards are kept and flagged."""
    card = F.col("record")
    thumb = classify_recommendation(card["recommendation"]).alias("thumb")
    return _explode_records(
        filter_by_page_kind(parsed, "reviews"),
        "review_cards",
        "card_pos",
        "page_no",
        "parent_url",
    ).select(
        "seq",
        "card_pos",
        "batch_ts",
        "page_no",
        F.col("parent_url").alias("product_url"),
        "record.reviewer_url",
        *(
            thumb if field == "thumb" else f"record.{field}"
            for field in REVIEW_FIELDS.names
        ),
        is_malformed(card).alias("malformed"),
    )
