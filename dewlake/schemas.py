"""Explicit schemas for every input and stored table. The library never infers a schema from files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
LISTED_RATING = DecimalType(3, 2)


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Review card fields, all raw text except for the star rating.
REVIEW_FIELDS = columns(
    reviewer_name=TEXT,
    reviewer_age=TEXT,
    reviewer_description=TEXT,
    rating=INT,
    thumb=TEXT,
    review_text=TEXT,
    usage_period=TEXT,
    purchase_point=TEXT,
    review_date=TEXT,
)
CLEAN_REVIEW_FIELDS = columns(
    reviewer_name=TEXT,
    reviewer_age=TEXT,
    rating=INT,
    thumb=INT,
    review_text=TEXT,
    skin_type=TEXT,
    skin_tone=TEXT,
    undertone=TEXT,
    usage_period=TEXT,
    purchase_point=TEXT,
    platform=TEXT,
    review_date=DATE,
)

# Input schemas. `seq` is the read order, and `batch_ts`, the start time of a daily run, identifies the batch.
INGESTION_FIELDS = columns(seq=LONG, batch_ts=TIMESTAMP)
CRAWL_PAGES = columns(
    INGESTION_FIELDS,
    fetched_at=TIMESTAMP,
    url=TEXT,
    page_kind=TEXT,
    parent_url=TEXT,
    page_no=INT,
    html=TEXT,
)
SCRAPED_CATEGORIES = columns(INGESTION_FIELDS, category_name=TEXT, category_url=TEXT)
SCRAPED_PRODUCTS = columns(
    INGESTION_FIELDS,
    brand_name=TEXT,
    product_name=TEXT,
    rating=TEXT,
    reviews=TEXT,
    product_url=TEXT,
    category_url=TEXT,
    price=TEXT,
)
SCRAPED_REVIEWS = columns(
    INGESTION_FIELDS, columns(product_url=TEXT, reviewer_url=TEXT), REVIEW_FIELDS
)

# Parsed page content. Each page type populates its own fields.
PAGE_CONTENT = columns(
    links=ArrayType(columns(category_name=TEXT, category_url=TEXT)),
    product_cards=ArrayType(
        columns(
            brand_name=TEXT,
            product_name=TEXT,
            rating=TEXT,
            reviews=TEXT,
            product_url=TEXT,
        )
    ),
    has_more=BOOLEAN,
    price=TEXT,
    review_cards=ArrayType(
        columns(
            StructType([field for field in REVIEW_FIELDS if field.name != "thumb"]),
            recommendation=TEXT,
            has_profile=BOOLEAN,
            reviewer_url=TEXT,
        )
    ),
)

BRONZE_CATEGORY = columns(
    id=LONG, category_name=TEXT, category_url=TEXT, created_at=TIMESTAMP
)
BRONZE_PRODUCT = columns(
    id=LONG,
    product_name=TEXT,
    brand_name=TEXT,
    rating=TEXT,
    reviews=TEXT,
    price=TEXT,
    product_url=TEXT,
    category_id=LONG,
    created_at=TIMESTAMP,
)
BRONZE_REVIEW = columns(
    columns(id=LONG, product_id=LONG), REVIEW_FIELDS, created_at=TIMESTAMP
)

SILVER_CATEGORY = columns(id=LONG, category_name=TEXT, category_url=TEXT)
SILVER_PRODUCT = columns(
    id=LONG,
    product_name=TEXT,
    brand_name=TEXT,
    rating=LISTED_RATING,
    reviews=LONG,
    price=LONG,
    product_url=TEXT,
    category_id=LONG,
)
SILVER_REVIEW = columns(columns(id=LONG, product_id=LONG), CLEAN_REVIEW_FIELDS)

DIM_CATEGORY = SILVER_CATEGORY
DIM_PRODUCT = columns(
    id=LONG, product_name=TEXT, brand_name=TEXT, price=LONG, product_url=TEXT
)
DIM_REVIEW = columns(id=LONG, review_text=TEXT, rating=INT, review_date=DATE)
FACT = columns(
    product_id=LONG,
    review_id=LONG,
    category_id=LONG,
    rating=INT,
    thumb=INT,
    review_date=DATE,
)
STAR_TABLES = {
    "dim_category": DIM_CATEGORY,
    "dim_product": DIM_PRODUCT,
    "dim_review": DIM_REVIEW,
    "fact_product_review": FACT,
}

INPUT_TABLES = {
    "crawl_pages": CRAWL_PAGES,
    "scraped_categories": SCRAPED_CATEGORIES,
    "scraped_products": SCRAPED_PRODUCTS,
    "scraped_reviews": SCRAPED_REVIEWS,
    "bronze_category": BRONZE_CATEGORY,
    "bronze_product": BRONZE_PRODUCT,
    "bronze_review": BRONZE_REVIEW,
}

# Lineage columns identify a row's source record (`pos` distinguishes records that share a page's `seq`), so a load
# can detect records it has already ingested. Both are null for imported rows.
_LINEAGE_FIELDS = columns(seq=LONG, pos=INT)
_REJECTION_FIELDS = columns(pos=INT, reason=TEXT)
_FINDING_FIELDS = columns(
    table_name=TEXT, finding=TEXT, column_name=TEXT, id=LONG, detail=TEXT
)
_LEADERBOARD_FIELDS = columns(
    category_id=LONG, product_id=LONG, avg_rating=DOUBLE, review_count=LONG
)
_REVIEW_CARD = columns(
    columns(
        seq=LONG, card_pos=INT, batch_ts=TIMESTAMP, product_url=TEXT, reviewer_url=TEXT
    ),
    REVIEW_FIELDS,
)
# `crawl_day`, the date of `batch_ts`, is the partition column.
_CRAWLED_URL = columns(batch_ts=TIMESTAMP, crawl_day=DATE, product_url=TEXT)

# Warehouse table schemas, keyed by path relative to the warehouse root.
TABLES = {
    "received/pages": columns(
        INGESTION_FIELDS,
        columns(url=TEXT, page_kind=TEXT, parent_url=TEXT, page_no=INT),
        PAGE_CONTENT,
    ),
    "received/categories": columns(SCRAPED_CATEGORIES, pos=INT),
    "received/products": columns(SCRAPED_PRODUCTS, pos=INT),
    "received/reviews": columns(SCRAPED_REVIEWS, pos=INT),
    "bronze/category": BRONZE_CATEGORY,
    "bronze/product": columns(BRONZE_PRODUCT, _LINEAGE_FIELDS),
    "bronze/review": columns(BRONZE_REVIEW, _LINEAGE_FIELDS),
    # Each id maps to a URL or, if there is no URL, to the source `record` it was assigned to.
    "bronze/category_ids": columns(id=LONG, category_url=TEXT, record=TEXT),
    "bronze/product_ids": columns(id=LONG, product_url=TEXT, record=TEXT),
    "silver/category": SILVER_CATEGORY,
    "silver/product": SILVER_PRODUCT,
    "silver/review": SILVER_REVIEW,
    **{f"gold/{name}": schema for name, schema in STAR_TABLES.items()},
    "history/category": BRONZE_CATEGORY,
    "history/review": columns(BRONZE_REVIEW, load_date=DATE),
    "rejected/category": columns(SCRAPED_CATEGORIES, _REJECTION_FIELDS),
    "rejected/product": columns(SCRAPED_PRODUCTS, _REJECTION_FIELDS),
    "rejected/review": columns(SCRAPED_REVIEWS, _REJECTION_FIELDS),
    "repairs/review_ids": columns(_LINEAGE_FIELDS, id=LONG),
    "withdrawn/review": columns(BRONZE_REVIEW, _LINEAGE_FIELDS, reason=TEXT),
    "audit/loads": columns(
        batch_ts=TIMESTAMP,
        table_name=TEXT,
        received=LONG,
        rejected=LONG,
        skipped=LONG,
        stored=LONG,
        table_rows=LONG,
    ),
    "audit/review_stops": columns(
        batch_ts=TIMESTAMP,
        product_url=TEXT,
        page_no=INT,
        seq=LONG,
        card_pos=INT,
        url=TEXT,
        reason=TEXT,
    ),
    "audit/silver_findings": _FINDING_FIELDS,
    "audit/overlong_reviews": _FINDING_FIELDS,
    "audit/fact_changes": columns(
        batch_ts=TIMESTAMP,
        review_id=LONG,
        change_kind=TEXT,
        product_url=TEXT,
        category_url=TEXT,
        rating=INT,
        thumb=INT,
        review_date=DATE,
    ),
    "live/review_cards": _REVIEW_CARD,
    "live/malformed_cards": _REVIEW_CARD,
    "live/cards": columns(
        _CRAWLED_URL, listing_seq=LONG, card_pos=INT, brand_name=TEXT, product_name=TEXT
    ),
    "live/prices": columns(_CRAWLED_URL, price_seq=LONG, price=TEXT),
    "live/priced_cards": columns(
        listing_seq=LONG,
        card_pos=INT,
        price_seq=LONG,
        batch_ts=TIMESTAMP,
        product_url=TEXT,
        brand_name=TEXT,
        product_name=TEXT,
        price=TEXT,
    ),
    "live/received_reviews": SCRAPED_REVIEWS,
    "live/reviews": columns(
        INGESTION_FIELDS, columns(product_id=LONG), CLEAN_REVIEW_FIELDS
    ),
    "live/rejected_reviews": columns(SCRAPED_REVIEWS, reason=TEXT),
    "live/distinct_reviews": columns(
        product_id=LONG,
        reviewer_name=TEXT,
        rating=INT,
        review_text=TEXT,
        review_id=LONG,
    ),
    "live/fact_product_review": FACT,
}

# Tables that are overwritten while in use, often with data derived from their own contents.
DOUBLE_BUFFERED_TABLES = {
    "history/catalog": columns(
        columns(product_url=TEXT, id=LONG, stored_id=LONG, status=TEXT),
        columns(rating=TEXT, reviews=TEXT, price=TEXT, updated_at=TIMESTAMP, seq=LONG),
    ),
    "live/daily_review_counts": columns(
        review_date=DATE,
        platform=TEXT,
        review_count=LONG,
        thumbs_up=LONG,
        avg_rating=DOUBLE,
    ),
    "live/product_standings": _LEADERBOARD_FIELDS,
    "live/shortlists": columns(_LEADERBOARD_FIELDS, is_bar=BOOLEAN, place=INT),
    "live/top_products": columns(
        category_id=LONG,
        place=INT,
        product_id=LONG,
        avg_rating=DOUBLE,
        review_count=LONG,
    ),
    "live/catalog": columns(
        product_url=TEXT,
        seq=LONG,
        batch_ts=TIMESTAMP,
        category_url=TEXT,
        brand_name=TEXT,
        product_name=TEXT,
        rating=LISTED_RATING,
        price=LONG,
        first_seen=TIMESTAMP,
    ),
}

# Maximum length of raw text columns, in characters (code points). Unlisted columns have no limit.
LENGTH_LIMITS = {
    "category": {"category_name": 255},
    "product": {
        "product_name": 255,
        "brand_name": 255,
        "rating": 50,
        "reviews": 50,
        "price": 50,
    },
    "review": {
        "reviewer_name": 255,
        "reviewer_age": 50,
        "thumb": 50,
        "usage_period": 100,
        "purchase_point": 100,
        "review_date": 100,
    },
}
