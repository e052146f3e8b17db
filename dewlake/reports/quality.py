"""Data quality reports: constraint violations, reviews missing from the fact table, and default-value rates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.functions import catalog, reviews
from dewlake.layer import Layer
from dewlake.operators.integrity import (
    find_orphans,
    find_overlong_values,
    find_duplicate_keys,
)
from dewlake.operators.joins import salted_lookup, union_by_name
from dewlake.plans import records
from dewlake.plans.gold import get_categorized_products
from dewlake.plans.silver import (
    CATEGORY_KEY,
    PRODUCT_KEY,
    clean_review_fields,
    normalize_category_keys,
    normalize_product_keys,
    load_date,
)
from dewlake.schemas import LENGTH_LIMITS


def _add_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(F.lit(label).alias(name) for name, label in labels.items()), "*")


def check_unique_keys(bronze: Layer) -> DataFrame:
    """Find null or duplicate ids, and duplicate category and product URLs. Multiple null URLs are allowed."""
    checks = [(entity, "id") for entity in bronze.by_kind()] + [
        ("category", "category_url"),
        ("product", "product_url"),
    ]
    return union_by_name(
        _add_label_columns(
            find_duplicate_keys(bronze.by_kind()[entity], key, nullable=key != "id"),
            table_name=f"bronze_{entity}",
            column_name=key,
        )
        for entity, key in checks
    )


def check_foreign_keys(layers: Mapping[str, Layer]) -> DataFrame:
    """Find orphaned products and reviews in each of the given layers."""
    orphan_dfs = []
    for name, layer in layers.items():
        orphan_dfs += [
            _add_label_columns(
                find_orphans(layer.products, "category_id", layer.categories),
                layer=name,
                table_name="product",
            ),
            _add_label_columns(
                find_orphans(layer.reviews, "product_id", layer.products),
                layer=name,
                table_name="review",
            ),
        ]
    return union_by_name(orphan_dfs)


def check_string_lengths(scraped: Layer, bronze: Layer) -> DataFrame:
    """Find scraped and bronze values that exceed `LENGTH_LIMITS`. Redeliveries are deduplicated in the results only."""
    scraped_violations = union_by_name(
        _add_label_columns(
            find_overlong_values(df, "seq", LENGTH_LIMITS[entity]),
            table_name=f"scraped_{plural}",
        )
        for plural, (entity, df) in zip(Layer._fields, scraped.by_kind().items())
    )
    bronze_violations = (
        _add_label_columns(
            find_overlong_values(df, "id", LENGTH_LIMITS[entity]),
            table_name=f"bronze_{entity}",
        )
        for entity, df in bronze.by_kind().items()
    )
    return union_by_name([scraped_violations.distinct(), *bronze_violations])


def reconcile_layers(bronze: Layer, silver: Layer) -> DataFrame:
    """Count the reviews that reach the fact table and those dropped at each stage, per load date."""
    stages = {
        "in_bronze": bronze.products.select("id"),
        "in_silver": silver.products.select("id"),
        "in_category": get_categorized_products(silver).select("product_id"),
    }
    products = (
        union_by_name(
            ids.toDF("product_id").withColumn(stage, F.lit(True))
            for stage, ids in stages.items()
        )
        .groupBy("product_id")
        .agg(*(F.bool_or(stage).alias(stage) for stage in stages))
    )
    outcomes = {
        "null_product": F.col("product_id").isNull(),
        "unknown_product": F.col("product_id").isNotNull()
        & F.col("in_bronze").isNull(),
        "repeated_product": F.col("in_bronze") & F.col("in_silver").isNull(),
        "lost_category": F.col("in_silver") & F.col("in_category").isNull(),
        "fact_reviews": F.col("in_category"),
    }
    counts = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in outcomes.items()
    )
    return (
        bronze.reviews.groupBy(load_date(), "product_id")
        .count()
        .join(products, "product_id", "left")
        .groupBy("load_date")
        .agg(F.sum("count").alias("bronze_reviews"), *counts)
    )


def profile_load_quality(bronze_reviews: DataFrame) -> DataFrame:
    """Compute the fraction of reviews for which each cleaning rule fell back to its default, per load date."""
    fallbacks = {
        "unknown_skin_type": F.col("skin_type") == reviews.UNKNOWN,
        "unknown_skin_tone": F.col("skin_tone") == reviews.UNKNOWN,
        "unknown_undertone": F.col("undertone") == reviews.UNKNOWN,
        "other_platform": F.col("platform") == reviews.OTHER_PLATFORM,
        "no_date": F.col("review_date").isNull(),
        "invalid_rating": reviews.valid_rating(F.col("rating")).isNull(),
        "no_thumb": ~F.col("raw_thumb")
        .isin(reviews.THUMB_UP, reviews.THUMB_DOWN)
        .eqNullSafe(True),
    }
    fallback_rates = (
        F.avg(condition.cast("int")).alias(name)
        for name, condition in fallbacks.items()
    )
    cleaned = clean_review_fields(
        bronze_reviews.withColumn("raw_thumb", F.col("thumb"))
    )
    return cleaned.groupBy(load_date()).agg(
        F.count("*").alias("review_count"), *fallback_rates
    )


def find_unmapped_purchase_points(bronze_reviews: DataFrame) -> DataFrame:
    """Find stores that match no platform rule, with their share of all reviews, to show which rules to add.

    Reviews are aggregated by spelling first, so the rules run once per spelling instead of once per review. The filter
    depends on the count to prevent predicate pushdown below the aggregation.
    """
    total_reviews = bronze_reviews.agg(F.count("*")).scalar()
    is_unmapped = reviews.classify_platform(F.col("store")) == reviews.OTHER_PLATFORM
    return (
        bronze_reviews.groupBy("purchase_point")
        .count()
        .withColumn("store", reviews.normalize_purchase_point(F.col("purchase_point")))
        .withColumn("unmapped", F.when(is_unmapped, F.col("count")))
        .filter(F.col("unmapped").isNotNull())
        .groupBy(F.lower(F.trim("store")).alias("store"))
        .agg(
            F.sum("unmapped").alias("review_count"),
            F.count("purchase_point").alias("spellings"),
        )
        .withColumn("review_share", F.col("review_count") / total_reviews)
    )


def profile_unparseable_values(bronze: Layer) -> DataFrame:
    """Group raw values that parse to null by pattern, to show which formats are worth a parsing rule.

    The `shape` column replaces each run of digits with a 9, so `Rp 9.500` and `Rp 125.000` are both `Rp 9.9`.
    """
    placeholder_date = F.to_date(F.lit("2000-01-01"))
    parsers_by_entity = {
        "product": {
            "price": catalog.price_amount,
            "rating": catalog.listed_rating,
            "reviews": catalog.review_count,
        },
        "review": {
            "review_date": lambda text: reviews.resolve_review_date(
                text, placeholder_date
            )
        },
    }
    unparseable_dfs = []
    for entity, parsers in parsers_by_entity.items():
        failures = (
            F.when(parse(F.col(name)).isNull(), F.col(name)).alias(name)
            for name, parse in parsers.items()
        )
        values = (
            bronze.by_kind()[entity]
            .select(*failures)
            .unpivot([], None, "column_name", "value")
        )
        unparseable_dfs.append(_add_label_columns(values.dropna(), table_name=entity))
    shape = F.regexp_replace("value", r"\d+", "9").alias("shape")
    groups = union_by_name(unparseable_dfs).groupBy("table_name", "column_name", shape)
    return groups.agg(F.count("*").alias("row_count"), F.min("value").alias("example"))


def find_dropped_duplicates(bronze: Layer) -> DataFrame:
    """Find the categories and products dropped by deduplication, with the id of the retained record.

    Child rows are not remapped to that record, so `stranded_rows` counts the orphaned products or reviews that are
    missing from gold for each dropped duplicate.
    """
    dedup_specs = {
        "category": (
            normalize_category_keys(bronze.categories),
            CATEGORY_KEY,
            bronze.products,
        ),
        "product": (
            normalize_product_keys(bronze.products),
            PRODUCT_KEY,
            bronze.reviews,
        ),
    }
    report_dfs = []
    for entity, (normalized, key, children) in dedup_specs.items():
        keyed = normalized.select(
            "id", F.sha2(F.to_json(F.struct(*key)), 256).alias("key")
        )
        dup_keys = (
            keyed.groupBy("key")
            .agg(F.min("id").alias("kept_id"), F.count("*").alias("rows"))
            .filter("rows > 1")
        )
        dropped = salted_lookup(keyed, dup_keys, "key", "id").filter(
            F.col("id") != F.col("kept_id")
        )
        child_counts = children.groupBy(F.col(f"{entity}_id").alias("id")).agg(
            F.count("*").alias("stranded_rows")
        )
        report = (
            dropped.join(child_counts, "id", "left")
            .select("id", "kept_id", "stranded_rows")
            .fillna(0)
        )
        report_dfs.append(_add_label_columns(report, table_name=entity))
    return union_by_name(report_dfs)


def preview_rejections(scraped: Layer) -> DataFrame:
    """Count the records that the daily load of `scraped` would reject, per batch, table and reason.

    As in that load, a product needs an accepted category in the same batch, and a review an accepted product. This is
    a dry run that writes nothing, so data can be inspected before loading. `first_seq` identifies a sample record.
    """
    categories = records.screen_categories(scraped.categories)
    products = records.screen_batch_products(scraped.products, categories)
    validated_reviews = records.screen_batch_reviews(
        scraped.reviews, records.unnumbered(products, "product")
    )
    validated = Layer(categories, products, validated_reviews)
    rejections = union_by_name(
        _add_label_columns(
            records.rejected(df).select("batch_ts", "reason", "seq"), table_name=entity
        )
        for entity, df in validated.by_kind().items()
    )
    groups = rejections.groupBy("batch_ts", "table_name", "reason")
    return groups.agg(
        F.count_distinct("seq").alias("record_count"), F.min("seq").alias("first_seq")
    )
