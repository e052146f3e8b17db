"""URL builders for crawled pages. Inputs are not trimmed or URL-encoded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The site's pagination query strings for listings and for reviews (no facet filters, newest first).
LISTING_QUERY = "?page="
REVIEWS_QUERY = "?cat=&cat_id=0&age_range=&skin_type=&skin_tone=&skin_undertone=&hair_texture=&hair_type=&order=newest&page="


def listing_url(category_url: Column, page_no: Column) -> Column:
    return F.concat(category_url, F.lit(LISTING_QUERY), page_no.cast("string"))


def reviews_url(product_url: Column, page_no: Column) -> Column:
    return F.concat(product_url, F.lit(REVIEWS_QUERY), page_no.cast("string"))
