"""Cleaning rules for categories and products. Unparseable text yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewlake.schemas import LISTED_RATING

# The site's formats for category links, prices, review counts and ratings.
CATEGORY_SLUG_PATTERN = r"/products/[^/]+/([^/?]+)"
SLUG_SUFFIX_PATTERN = r"-\d+\z"
PRICE_FORMATTING_PATTERN = r"Rp\.\s?|\."
REVIEW_COUNT_PATTERN = r"\((\d+)\)"
INTEGER_PATTERN = r"\A\d{1,18}\z"
RATING_PATTERN = r"\A\d(\.\d{1,2})?\z"
NO_PRICE = "Price not available"


def _default_if_empty(name: Column, fallback: Column) -> Column:
    """Return `name`, or `fallback` if it is null or empty. Whitespace does not count as empty."""
    return F.when(name != "", name).otherwise(fallback)


def fill_category_name(name: Column, url: Column) -> Column:
    """Name a picture link after its slug: `/products/cleanser/facial-wash-12` gives `Facial-wash`."""
    slug = F.regexp_extract(url, CATEGORY_SLUG_PATTERN, 1)
    return _default_if_empty(
        name, F.initcap(F.regexp_replace(slug, SLUG_SUFFIX_PATTERN, ""))
    )


def url_segments(url: Column) -> Column:
    """Split a URL on slashes, keeping empty segments."""
    return F.split(url, "/")


def segment_from_end(url: Column, position: int) -> Column:
    """Return the URL segment at `position` from the end (1 is the last), or null if out of range."""
    return F.try_element_at(url_segments(url), F.lit(-position))


def fill_brand_name(brand: Column, url: Column) -> Column:
    """Fill a missing brand with the uppercased brand segment of a URL ending in `/<brand>/<product>`."""
    return _default_if_empty(brand, F.upper(segment_from_end(url, 2)))


def fill_product_name(name: Column, url: Column) -> Column:
    """Fill a missing product name with the uppercased product segment of a URL ending in `/<brand>/<product>`."""
    return _default_if_empty(name, F.upper(segment_from_end(url, 1)))


def clean_price(text: Column) -> Column:
    """Strip the currency prefix and thousands separators: `Rp. 125.000` gives `125000`."""
    return F.regexp_replace(text, PRICE_FORMATTING_PATTERN, "")


def clean_review_count(text: Column) -> Column:
    """Extract the first parenthesized integer: `(87) reviews` gives `87`, and `(1.2k)` gives an empty string."""
    return F.regexp_extract(text, REVIEW_COUNT_PATTERN, 1)


def parse_integer(text: Column) -> Column:
    """Cast a string of up to 18 digits to bigint; return null for anything else."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def price_amount(text: Column) -> Column:
    """Parse a raw price into whole rupiah."""
    return parse_integer(clean_price(text))


def review_count(text: Column) -> Column:
    """Parse a product's site-reported review count as an integer."""
    return parse_integer(clean_review_count(text))


def listed_rating(text: Column) -> Column:
    """Parse the site-reported mean rating, such as `4.6`, as an exact decimal."""
    return F.when(text.rlike(RATING_PATTERN), text.try_cast(LISTED_RATING))


def brand_key(brand: Column) -> Column:
    """Normalize a brand name so that `ACME-LAB` from a URL matches `Acme Lab` from a card."""
    return F.trim(F.replace(F.upper(brand), F.lit("-"), F.lit(" ")))


def url_key(url: Column) -> Column:
    """Lowercase a product URL and strip its query, fragment and trailing slashes; return null if empty."""
    path = F.substring_index(F.substring_index(F.lower(url), "?", 1), "#", 1)
    return F.nullif(F.rtrim(path, F.lit("/")), F.lit(""))


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name; return null if the result is empty."""
    return F.nullif(F.trim(F.lower(name)), F.lit(""))
