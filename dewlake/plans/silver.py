"""Bronze to silver: fill missing names, deduplicate and cast raw text to typed columns."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewlake import schemas
from dewlake.functions import catalog, reviews
from dewlake.layer import ENTITY_TYPES, Layer
from dewlake.operators.groups import first_per_key
from dewlake.operators.integrity import (
    IntegrityError,
    find_orphans,
    find_overlong_values,
    find_duplicate_keys,
)
from dewlake.operators.joins import union_by_name
from dewlake.session import run_concurrently
from dewlake.sources.warehouse import Warehouse

# Deduplication keys, compared after cleaning with nulls treated as equal. The row with the lowest id is kept.
CATEGORY_KEY = ("category_url", "category_name")
PRODUCT_KEY = ("product_url", "brand_name", "product_name", "price")


def normalize_category_keys(bronze_categories: DataFrame) -> DataFrame:
    """Normalize the `CATEGORY_KEY` columns, deriving missing names from the URL."""
    name = catalog.fill_category_name(F.col("category_name"), F.col("category_url"))
    return bronze_categories.withColumn("category_name", name)


def dedup_categories(categories: DataFrame) -> DataFrame:
    return categories.groupBy(*CATEGORY_KEY).agg(F.min("id").alias("id"))


def clean_categories(bronze_categories: DataFrame) -> DataFrame:
    """Build silver categories by filling missing names and deduplicating. A URL with two names keeps both rows."""
    return dedup_categories(normalize_category_keys(bronze_categories)).select(
        *schemas.SILVER_CATEGORY.names
    )


def fill_product_names(products: DataFrame) -> DataFrame:
    """Derive missing brand and product names from the URL."""
    url = F.col("product_url")
    return products.withColumns(
        {
            "brand_name": catalog.fill_brand_name(F.col("brand_name"), url),
            "product_name": catalog.fill_product_name(F.col("product_name"), url),
        }
    )


def normalize_product_keys(bronze_products: DataFrame) -> DataFrame:
    """Normalize the `PRODUCT_KEY` columns. Price remains a string so that unparseable values stay distinct."""
    return fill_product_names(bronze_products).withColumn(
        "price", catalog.clean_price(F.col("price"))
    )


def dedup_products(products: DataFrame) -> DataFrame:
    return first_per_key(products, PRODUCT_KEY, ["id"])


def cast_product_measures(products: DataFrame) -> DataFrame:
    """Cast rating, review count and the already cleaned price so that they sort and compare numerically."""
    return products.withColumns(
        {
            "rating": catalog.listed_rating(F.col("rating")),
            "reviews": catalog.review_count(F.col("reviews")),
            "price": catalog.parse_integer(F.col("price")),
        }
    )


def clean_products(bronze_products: DataFrame) -> DataFrame:
    """Build silver products: fill missing names, deduplicate, and cast price, rating and review count to numbers."""
    columns = schemas.SILVER_PRODUCT.names
    deduplicated = dedup_products(
        normalize_product_keys(bronze_products.select(*columns))
    )
    return cast_product_measures(deduplicated).select(*columns)


def load_date() -> Column:
    """Return the date on which a bronze row was loaded."""
    return F.to_date("created_at").alias("load_date")


def review_date() -> Column:
    """Parse a raw review's date. Relative dates resolve against the load date, so they are stable across rebuilds."""
    return reviews.resolve_review_date(F.col("review_date"), load_date())


def clean_review_fields(raw_reviews: DataFrame) -> DataFrame:
    """Apply all review cleaning rules, preserving other columns. As a pure projection, this also works on streams."""
    cleaned = raw_reviews.withColumns(
        {
            **reviews.parse_skin_profile(F.col("reviewer_description")),
            "rating": reviews.fill_rating(F.col("rating")),
            "thumb": reviews.encode_thumb(F.col("thumb")),
            "purchase_point": reviews.normalize_purchase_point(F.col("purchase_point")),
            "review_date": review_date(),
        }
    )
    return cleaned.withColumn(
        "platform", reviews.classify_platform(F.col("purchase_point"))
    )


def clean_reviews(bronze_reviews: DataFrame) -> DataFrame:
    """Build silver reviews, one per bronze row, including re-scraped duplicates and orphans."""
    return clean_review_fields(bronze_reviews).select(*schemas.SILVER_REVIEW.names)


def clean(bronze: Layer) -> Layer:
    """Return the silver layer as a lazy view of bronze."""
    return Layer(
        clean_categories(bronze.categories),
        clean_products(bronze.products),
        clean_reviews(bronze.reviews),
    )


def rebuild_silver(warehouse: Warehouse, bronze: Layer) -> None:
    """Replace the three silver tables and their list of findings, `audit/silver_findings`.

    Null or repeated ids would multiply rows in every later join, so they stop the job before anything is replaced.
    """
    validate_primary_keys(bronze)
    store(warehouse, clean(bronze))
    silver = read_silver(warehouse)
    warehouse.table("audit/silver_findings").replace(
        build_audit_findings(silver, _find_length_violations("review", silver.reviews))
    )


def update_silver(warehouse: Warehouse) -> int:
    """Update silver incrementally from stored bronze, cleaning and validating only new or changed review loads.

    A silver review depends only on its bronze row, so the result matches `rebuild_silver` unless a cleaning rule changed.
    For the remaining reviews only `product_id` is read, since a new catalog can orphan any of them.

    Returns the highest review id in the processed loads, or 0 if there were none.
    """
    bronze = warehouse.layer("bronze")
    source = warehouse.table("bronze/review")
    target = warehouse.table("silver/review")
    min_id, max_id = (
        source.read_parts(target.lagging_parts(source))
        .agg(F.min("id"), F.max("id"))
        .first()
    )
    needs_validation = (
        F.col("id").between(F.lit(min_id), F.lit(max_id)) | F.col("id").isNull()
    )
    validate_primary_keys(
        bronze._replace(reviews=bronze.reviews.filter(needs_validation))
    )
    store(
        warehouse,
        clean(bronze),
        partial(
            target.catch_up,
            source,
            lambda rows: sort_partitions_by_date(clean_reviews(rows)),
        ),
    )
    length_violations = warehouse.table("audit/overlong_reviews")
    length_violations.catch_up(target, partial(_find_length_violations, "review"))
    warehouse.table("audit/silver_findings").replace(
        build_audit_findings(read_silver(warehouse), length_violations.read())
    )
    return max_id or 0


def sort_partitions_by_date(rows: DataFrame) -> DataFrame:
    """Sort reviews by date within each partition, without a shuffle, so that date filters can skip most data pages."""
    return rows.sortWithinPartitions("review_date")


def store(
    warehouse: Warehouse, silver: Layer, write_reviews: Callable[[], None] | None = None
) -> None:
    """Create or overwrite the three silver tables. `write_reviews` optionally overrides how reviews are written."""
    run_concurrently(
        warehouse.spark,
        partial(warehouse.table("silver/category").replace, silver.categories),
        partial(warehouse.table("silver/product").replace, silver.products),
        write_reviews
        or partial(
            warehouse.table("silver/review").replace,
            sort_partitions_by_date(silver.reviews),
        ),
    )
    for kind in ENTITY_TYPES:
        warehouse.table(f"silver/{kind}").mark_finished()


def read_silver(warehouse: Warehouse) -> Layer:
    """Read the stored silver layer. Raise `IntegrityError` if it was never built or its rebuild was interrupted."""
    if not all(
        warehouse.table(f"silver/{kind}").is_finished() for kind in ENTITY_TYPES
    ):
        raise IntegrityError(
            f"the silver layer of {warehouse.root} is missing or incomplete; rebuild it first"
        )
    return warehouse.layer("silver")


def validate_primary_keys(layer: Layer) -> None:
    """Raise `IntegrityError` unless every table's ids are non-null and unique."""
    violations = union_by_name(
        find_duplicate_keys(df, "id", nullable=False).withColumn(
            "table_name", F.lit(kind)
        )
        for kind, df in layer.by_kind().items()
    )
    counts = sorted(violations.groupBy("table_name").agg(F.sum("row_count")).collect())
    if counts:
        raise IntegrityError(
            "null or repeated ids: "
            + ", ".join(f"{count} {kind} rows" for kind, count in counts)
        )


def build_audit_findings(
    silver: Layer, review_length_violations: DataFrame
) -> DataFrame:
    """Report orphans, duplicate product URLs and length violations. The affected rows remain in silver."""
    orphan_products = find_orphans(silver.products, "category_id", silver.categories)
    orphan_reviews = find_orphans(silver.reviews, "product_id", silver.products)
    duplicate_urls = find_duplicate_keys(silver.products, "product_url")
    findings = [
        _format_findings(
            orphan_products,
            "product",
            "orphan",
            F.lit("category_id"),
            "id",
            "missing_id",
        ),
        _format_findings(
            orphan_reviews, "review", "orphan", F.lit("product_id"), "id", "missing_id"
        ),
        _format_findings(
            duplicate_urls,
            "product",
            "repeated",
            F.lit("product_url"),
            "first_id",
            "key_value",
        ),
        _find_length_violations("category", silver.categories),
        _find_length_violations("product", silver.products),
    ]
    return union_by_name([*findings, review_length_violations])


def _find_length_violations(kind: str, rows: DataFrame) -> DataFrame:
    dtypes = dict(rows.dtypes)
    limits = {
        name: limit
        for name, limit in schemas.LENGTH_LIMITS[kind].items()
        if dtypes[name] == "string"
    }
    violations = find_overlong_values(rows, "id", limits)
    return _format_findings(
        violations, kind, "too long", F.col("column_name"), "row_id", "actual_length"
    )


def _format_findings(
    rows: DataFrame,
    kind: str,
    finding: str,
    column_name: Column,
    id_col: str,
    detail: str,
) -> DataFrame:
    columns = [
        F.lit(kind),
        F.lit(finding),
        column_name,
        id_col,
        F.col(detail).cast("string"),
    ]
    return rows.select(*columns).toDF(
        "table_name", "finding", "column_name", "id", "detail"
    )


def summarize_rebuild(warehouse: Warehouse, bronze: Layer) -> DataFrame:
    """Count rows read and written per table, and the written rows that are orphaned or missing their most used field."""
    incomplete_conditions = {
        "category": F.coalesce("category_name", F.lit("")) == "",
        "product": F.col("price").isNull(),
        "review": F.col("review_date").isNull(),
    }
    silver_tables = read_silver(warehouse).by_kind()
    findings = warehouse.table("audit/silver_findings").read()
    counts = [
        findings.filter(F.col("finding") == "orphan")
        .groupBy("table_name")
        .agg(F.count("*").alias("orphan_rows"))
    ]
    for kind, df in bronze.by_kind().items():
        name = F.lit(kind).alias("table_name")
        silver_aggs = [
            F.count("*").alias("silver_rows"),
            F.count_if(incomplete_conditions[kind]).alias("incomplete_rows"),
        ]
        counts += [
            df.agg(name, F.count("*").alias("bronze_rows")),
            silver_tables[kind].agg(name, *silver_aggs),
        ]
    measures = ["bronze_rows", "silver_rows", "orphan_rows", "incomplete_rows"]
    return (
        union_by_name(counts)
        .groupBy("table_name")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .fillna(0)
    )
