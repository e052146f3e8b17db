"""Expected output schema of each built-in query."""

_RESULT_TYPES_SPEC = """
pages_to_gold: review_id bigint, category_name string, product_url string, brand_name string, product_name string,
    price bigint, review_text string, rating int, thumb int, review_date date
pages_to_bronze: table_name string, name string, detail string, url string, parent_url string, created_at timestamp_ntz
late_page_backfill: seq bigint, card_pos int, review_id bigint, status string, batch_ts timestamp_ntz,
    product_url string, reviewer_name string, review_text string, price string
bronze_to_silver: table_name string, bronze_rows bigint, silver_rows bigint, orphan_rows bigint, incomplete_rows bigint
silver_to_gold: review_id bigint, product_id bigint, category_id bigint, rating int, thumb int, review_date date,
    category_name string, category_url string, product_name string, brand_name string, price bigint, product_url string,
    review_text string
daily_load_restart: batch_ts timestamp_ntz, table_name string, received bigint, rejected bigint, skipped bigint,
    stored bigint, table_rows bigint
incremental_gold_refresh: batch_ts timestamp_ntz, review_id bigint, change_kind string, product_url string,
    category_url string, rating int, thumb int, review_date date
scrape_categories: seq bigint, link_pos int, batch_ts timestamp_ntz, category_name string, category_url string
scrape_products: seq bigint, card_pos int, batch_ts timestamp_ntz, brand_name string, product_name string,
    rating string, reviews string, product_url string, category_url string, price string
scrape_reviews: seq bigint, card_pos int, batch_ts timestamp_ntz, page_no int, product_url string, reviewer_url string,
    reviewer_name string, reviewer_age string, reviewer_description string, rating int, thumb string,
    review_text string, usage_period string, purchase_point string, review_date string
review_stops: batch_ts timestamp_ntz, product_url string, page_no int, seq bigint, card_pos int, url string,
    reason string
listing_page_urls: category_url string, page_no int, url string
review_page_urls: product_url string, page_no int, url string
detect_next_page: seq bigint, url string, page_no int, has_more boolean
extract_categories: seq bigint, link_pos int, batch_ts timestamp_ntz, category_name string, category_url string
extract_product_cards: seq bigint, card_pos int, batch_ts timestamp_ntz, brand_name string, product_name string,
    rating string, reviews string, product_url string, category_url string
extract_product_price: seq bigint, batch_ts timestamp_ntz, product_url string, price string
extract_review_cards: seq bigint, card_pos int, batch_ts timestamp_ntz, page_no int, product_url string,
    reviewer_url string, reviewer_name string, reviewer_age string, reviewer_description string, rating int,
    thumb string, review_text string, usage_period string, purchase_point string, review_date string, malformed boolean
crawl_frontier: batch_ts timestamp_ntz, page_kind string, url string, attempts bigint
crawl_health: batch_ts timestamp_ntz, page_kind string, fetches bigint, distinct_urls bigint, failed bigint,
    barren bigint, records bigint, malformed bigint
load_bronze_category: id bigint, category_name string, category_url string, created_at timestamp_ntz
load_bronze_product: id bigint, product_name string, brand_name string, rating string, reviews string, price string,
    product_url string, category_id bigint, created_at timestamp_ntz
load_bronze_review: id bigint, product_id bigint, reviewer_name string, reviewer_age string,
    reviewer_description string, rating int, thumb string, review_text string, usage_period string,
    purchase_point string, review_date string, created_at timestamp_ntz
merge_new_reviews: seq bigint, batch_ts timestamp_ntz, product_id bigint, reviewer_name string, rating int,
    review_text string
catalog_upsert: product_url string, id bigint, stored_id bigint, status string, rating string, reviews string,
    price string, updated_at timestamp_ntz
cascade_delete: table_name string, id bigint, parent_id bigint
review_history_append: load_date date, review_count bigint, product_count bigint, first_id bigint, last_id bigint
silver_category: id bigint, category_name string, category_url string
silver_product: id bigint, product_name string, brand_name string, rating decimal(3,2), reviews bigint, price bigint,
    product_url string, category_id bigint
silver_review: id bigint, product_id bigint, reviewer_name string, reviewer_age string, rating int, thumb int,
    review_text string, skin_type string, skin_tone string, undertone string, usage_period string,
    purchase_point string, platform string, review_date date
dim_category: id bigint, category_name string, category_url string
dim_product: id bigint, product_name string, brand_name string, price bigint, product_url string
dim_review: id bigint, review_text string, rating int, review_date date
fact_product_review: product_id bigint, review_id bigint, category_id bigint, rating int, thumb int, review_date date
review_mart: review_id bigint, product_id bigint, category_id bigint, category_name string, brand_name string,
    product_name string, price bigint, rating int, thumb int, review_date date, reviewer_name string,
    reviewer_age string, skin_type string, skin_tone string, undertone string, usage_period string, platform string
reviewer_skin_profile: id bigint, description string, skin_type string, skin_tone string, undertone string
purchase_platform: id bigint, purchase_point string, platform string
resolve_review_date: id bigint, date_text string, review_date date
check_unique_keys: table_name string, column_name string, key_value string, row_count bigint, first_id bigint
check_foreign_keys: layer string, table_name string, id bigint, missing_id bigint
check_string_lengths: table_name string, row_id bigint, column_name string, actual_length int, max_length int
layer_reconciliation: load_date date, bronze_reviews bigint, null_product bigint, unknown_product bigint,
    repeated_product bigint, lost_category bigint, fact_reviews bigint
load_quality_profile: load_date date, review_count bigint, unknown_skin_type double, unknown_skin_tone double,
    unknown_undertone double, other_platform double, no_date double, invalid_rating double, no_thumb double
unmapped_purchase_points: store string, review_count bigint, spellings bigint, review_share double
unreadable_value_shapes: table_name string, column_name string, shape string, row_count bigint, example string
dropped_repeats: table_name string, id bigint, kept_id bigint, stranded_rows bigint
rejection_preview: batch_ts timestamp_ntz, table_name string, reason string, record_count bigint, first_seq bigint
dashboard_refresh: tile string, label string, category_id bigint, product_id bigint, amount bigint
filtered_reviews: review_id bigint, product_id bigint, category_id bigint, rating int, platform string,
    skin_type string, skin_tone string, undertone string, review_date date
overall_totals: total_products bigint, total_categories bigint, total_reviews bigint
reviews_by_undertone: undertone string, review_count bigint
reviews_by_skin_tone: skin_tone string, review_count bigint
reviews_by_skin_type: skin_type string, review_count bigint
reviews_by_usage_period: usage_period string, review_count bigint
reviews_by_rating: rating int, review_count bigint
reviews_by_age: reviewer_age string, review_count bigint
dashboard_filter_cube: platform string, skin_type string, skin_tone string, undertone string, total_reviews bigint,
    total_products bigint, total_categories bigint, avg_rating double
product_rating: product_id bigint, category_id bigint, review_count bigint, avg_rating double, thumb_share double
top_products_per_category: category_id bigint, category_name string, place int, product_id bigint, brand_name string,
    product_name string, avg_rating double, review_count bigint
cheapest_high_rated_per_category: category_id bigint, category_name string, product_id bigint, brand_name string,
    product_name string, price bigint, avg_rating double, review_count bigint
listed_rating_picks: category_id bigint, pick string, place int, product_id bigint, listed_rating decimal(3,2),
    listed_reviews bigint, price bigint
top_products_per_skin_type: skin_type string, category_id bigint, place int, product_id bigint, avg_rating double,
    review_count bigint
cheaper_alternative: product_id bigint, category_id bigint, price bigint, avg_rating double, alternative_id bigint,
    alternative_price bigint, alternative_rating double
price_band_ratings: category_id bigint, band int, product_count bigint, min_price bigint, max_price bigint,
    review_count bigint, avg_rating double
brand_scorecard: brand string, product_count bigint, median_price double, review_count bigint, avg_rating double,
    thumb_share double
approx_price_quantiles: category_id bigint, product_count bigint, min_price bigint, max_price bigint, p25 bigint,
    p50 bigint, p75 bigint, p95 bigint
category_monthly_trend: category_id bigint, month_start date, review_count bigint, avg_rating double,
    count_change bigint, avg_rating_3m double
trending_products: category_id bigint, place int, product_id bigint, recent_count bigint, previous_count bigint,
    growth bigint
co_reviewed_products: product_id bigint, place int, other_id bigint, shared_reviewers bigint, similarity double
duplicate_product_groups: product_id bigint, group_id bigint, group_size bigint
catalog_changes: batch_ts timestamp_ntz, product_url string, change_kind string, old_price string, new_price string,
    old_rating string, new_rating string
product_price_history: product_url string, valid_from timestamp_ntz, valid_to timestamp_ntz, price bigint,
    previous_price bigint, sightings bigint
price_at_review: seq bigint, product_url string, rating int, review_date date, price bigint, price_since timestamp_ntz,
    latest_price bigint
product_category_bridge: product_url string, category_url string, first_seen timestamp_ntz, last_seen timestamp_ntz,
    batch_count bigint, is_primary boolean, category_count bigint
distinct_reviews: review_id bigint, product_id bigint, reviewer_name string, rating int, review_text string,
    review_date date, copies bigint, first_seen timestamp_ntz, last_seen timestamp_ntz
review_revisions: review_id bigint, previous_id bigint, product_id bigint, reviewer_name string,
    changed_at timestamp_ntz, old_rating int, new_rating int, text_changed boolean
listed_versus_collected: product_id bigint, listed_rating decimal(3,2), listed_reviews bigint, stored_rows bigint,
    collected bigint, collected_rating double, coverage double, rating_differs boolean
reviewer_summary: reviewer_name string, review_count bigint, product_count bigint, avg_rating double, first_review date,
    last_review date, reviewer_age string, skin_type string, skin_tone string, undertone string
review_bursts: product_id bigint, review_date date, review_count bigint, prior_count bigint, five_star_share double
copied_review_rings: reviewer_name string, ring_name string, ring_size bigint
complaint_terms: category_id bigint, place int, term string, low_count bigint, high_count bigint, gap double
approx_category_reach: category_id bigint, review_count bigint, reviewers bigint, products bigint
approx_rolling_reviewers: category_id bigint, review_date date, reviews_30d bigint, reviewers_30d bigint
stream_review_cards: seq bigint, card_pos int, batch_ts timestamp_ntz, product_url string, reviewer_url string,
    reviewer_name string, reviewer_age string, reviewer_description string, rating int, thumb string,
    review_text string, usage_period string, purchase_point string, review_date string
stream_card_prices: listing_seq bigint, card_pos int, price_seq bigint, batch_ts timestamp_ntz, product_url string,
    brand_name string, product_name string, price string
stream_review_intake: seq bigint, batch_ts timestamp_ntz, product_id bigint, reviewer_name string, reviewer_age string,
    rating int, thumb int, review_text string, skin_type string, skin_tone string, undertone string,
    usage_period string, purchase_point string, platform string, review_date date
stream_fact_reviews: product_id bigint, review_id bigint, category_id bigint, rating int, thumb int, review_date date
stream_daily_review_counts: review_date date, platform string, review_count bigint, thumbs_up bigint, avg_rating double
stream_top_products: category_id bigint, place int, product_id bigint, avg_rating double, review_count bigint
stream_distinct_reviews: product_id bigint, reviewer_name string, rating int, review_text string, review_id bigint
stream_latest_catalog: product_url string, seq bigint, batch_ts timestamp_ntz, category_url string, brand_name string,
    product_name string, rating decimal(3,2), price bigint, first_seen timestamp_ntz
reviewer_adjusted_rating: product_id bigint, reviewer_count bigint, adjusted_rating double
review_sentiment: review_id bigint, label int, score double
missing_thumb_prediction: review_id bigint, label int, probability double
product_recommendations: reviewer_name string, place int, product_id bigint, score double
product_segments: product_id bigint, price bigint, avg_rating double, review_count bigint, thumb_share double,
    segment int
review_topics: category_id bigint, category_name string, topic int, top_terms string, share double, product_count bigint
"""

RESULT_TYPES = {
    name: [tuple(column.split()) for column in columns.split(", ")]
    for name, columns in (
        line.split(": ")
        for line in _RESULT_TYPES_SPEC.strip().replace("\n    ", " ").splitlines()
    )
}
