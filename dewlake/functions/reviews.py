"""Cleaning rules for reviews. No rule depends on the current time, and unparseable text never fails a job."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewlake.functions.text import digest

UNKNOWN = "Unknown"
OTHER_PLATFORM = "Other"
THUMB_UP = "thumb_up"
THUMB_DOWN = "thumb_down"

# Natural key, since the site has no review ids. Rows are duplicates if these raw values match (null-safe equality).
REVIEW_KEY = ("product_id", "reviewer_name", "rating", "review_text")

# Skin profile keywords, case-sensitive and in order of precedence.
SKIN_TYPES = ("Combination", "Dry", "Oily", "Normal")
SKIN_TONES = ("Dark", "Light", "Medium")
UNDERTONES = ("Neutral", "Warm", "Cool")

# Canonical names of stores with many spellings, and the stores of each sales platform. Both are ASCII case-insensitive
# regex patterns (a dot matches any character), in order of precedence.
UNIFIED_STORES = ("FD Flash Sale", "Borma", "Lazada")
PLATFORM_STORES = {
    "E-commerce": ("Lazada", "Bukalapak", "Shopee", "JD.id", "Blibli.com"),
    "Supermarket": ("Carrefour", "Giant", "Hypermart"),
    "Official Website": ("Brand Website", "Official Brand Store"),
    "Event": ("Beauty Fest", "Azarine event", "Daily Event"),
}

# The site's review date formats.
YESTERDAY = "a day ago"
DAYS_AGO_PATTERN = r"(?<!\d)(\d+) days ago"
HOURS_AGO_PATTERN = r"\d hours ago"
CALENDAR_DATE_PATTERN = r"\A\d{1,2} [A-Za-z]{3} (?!0000)\d{4}\z"
CALENDAR_FORMAT = "d MMM yyyy"
MAX_DAYS_AGO = 99_999


def _first_matching_label(
    rules: Iterable[tuple[Column, str]], default: Column | str
) -> Column:
    """Return the label of the first matching rule, or `default` if none match."""
    (condition, label), *remaining_rules = rules
    case_expr = F.when(condition, label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def _first_matching_keyword(text: Column, keywords: Iterable[str]) -> Column:
    return _first_matching_label(
        ((text.contains(keyword), keyword) for keyword in keywords), UNKNOWN
    )


def _matches_any(text: Column, *patterns: str) -> Column:
    return text.rlike("(?i)" + "|".join(patterns))


def clean_description(text: Column) -> Column:
    """Strip the leading or trailing comma left in a skin profile by an unanswered first or last question."""
    return F.trim(
        F.regexp_replace(F.regexp_replace(text, r"\A\s*,", ""), r"(?<!\s)\s*,\s*\z", "")
    )


def classify_skin_type(description: Column) -> Column:
    return _first_matching_keyword(description, SKIN_TYPES)


def classify_skin_tone(description: Column) -> Column:
    return _first_matching_keyword(description, SKIN_TONES)


def classify_undertone(description: Column) -> Column:
    return _first_matching_keyword(description, UNDERTONES)


def parse_skin_profile(description: Column) -> dict[str, Column]:
    """The three attributes in a description such as `Oily, Medium Light, Warm`, which need not be cleaned first."""
    return {
        "skin_type": classify_skin_type(description),
        "skin_tone": classify_skin_tone(description),
        "undertone": classify_undertone(description),
    }


def classify_recommendation(text: Column) -> Column:
    """Map a card's recommendation text to `THUMB_UP` or `THUMB_DOWN`; return null if the card has none."""
    return F.when(text.contains("recommends"), THUMB_UP).when(
        text.isNotNull(), THUMB_DOWN
    )


def encode_thumb(thumb: Column) -> Column:
    """Encode `THUMB_UP` as 1 and anything else, including null, as 0."""
    return thumb.eqNullSafe(THUMB_UP).cast("int")


def fill_rating(rating: Column) -> Column:
    """Replace a null rating with 0."""
    return F.coalesce(rating, F.lit(0))


def valid_rating(rating: Column) -> Column:
    """Return the rating if it is between 1 and 5, otherwise null."""
    return F.when(rating.between(1, 5), rating)


def rating_polarity(rating: Column) -> Column:
    """Return 1 for four or five stars, 0 for one or two, and null otherwise."""
    return F.when(rating.isin(4, 5), 1).when(rating.isin(1, 2), 0)


def normalize_purchase_point(
    store: Column, unified: Iterable[str] = UNIFIED_STORES
) -> Column:
    """Map spelling variants of the `unified` stores to their canonical names, leaving other stores unchanged."""
    return _first_matching_label(
        ((_matches_any(store, name), name) for name in unified), store
    )


def classify_platform(
    store: Column, platforms: Mapping[str, Iterable[str]] = PLATFORM_STORES
) -> Column:
    """Return the sales platform of a store already normalized by `normalize_purchase_point`."""
    return _first_matching_label(
        ((_matches_any(store, *names), label) for label, names in platforms.items()),
        OTHER_PLATFORM,
    )


def resolve_review_date(text: Column, as_of: Column) -> Column:
    """Parse a date such as `6 days ago` or `03 Jan 2024`, resolving relative dates against the crawl date `as_of`."""
    days = F.regexp_extract(text, DAYS_AGO_PATTERN, 1).try_cast("int")
    return (
        F.when(text.contains(YESTERDAY), F.date_sub(as_of, 1))
        .when(
            text.rlike(DAYS_AGO_PATTERN),
            F.date_sub(as_of, F.when(days <= MAX_DAYS_AGO, days)),
        )
        .when(text.rlike(HOURS_AGO_PATTERN), as_of)
        .when(text.rlike(CALENDAR_DATE_PATTERN), F.try_to_date(text, CALENDAR_FORMAT))
    )


def review_key_columns() -> list[Column]:
    """Return the `REVIEW_KEY` columns, with `text_digest` in place of the text to reduce shuffle size."""
    return [
        (
            digest(F.col(name)).alias("text_digest")
            if name == "review_text"
            else F.col(name)
        )
        for name in REVIEW_KEY
    ]
