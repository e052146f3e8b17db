WITH delivered (table_name, input_name, seq, batch_ts, parent_fault) AS (
    SELECT 'category', 'scraped_categories', seq, batch_ts, NULL FROM scraped_categories
    UNION
    SELECT 'product', 'scraped_products', seq, batch_ts, CASE WHEN category_url IS NULL THEN 'no category link'
        WHEN NOT EXISTS (FROM fitting_categories c WHERE c.batch_ts = p.batch_ts AND c.category_url = p.category_url)
        THEN 'unknown category' END
    FROM scraped_products p
    UNION
    SELECT 'review', 'scraped_reviews', seq, batch_ts, CASE WHEN product_url IS NULL THEN 'no product link'
        WHEN NOT EXISTS (FROM loaded_products p WHERE p.batch_ts = r.batch_ts AND p.product_url = r.product_url)
        THEN 'unknown product' END
    FROM scraped_reviews r
), overlong AS (
    SELECT table_name AS input_name, row_id AS seq, min_by(column_name, list_position([
        'category_name', 'product_name', 'brand_name', 'rating', 'reviews', 'price',
        'reviewer_name', 'reviewer_age', 'thumb', 'usage_period', 'purchase_point', 'review_date'
    ], column_name)) || ' too long' AS length_fault
    FROM check_string_lengths
    GROUP BY table_name, row_id
)
SELECT batch_ts, table_name, coalesce(length_fault, parent_fault) AS reason, count(*) AS record_count,
    min(seq) AS first_seq
FROM delivered
LEFT JOIN overlong USING (input_name, seq)
WHERE reason IS NOT NULL
GROUP BY ALL
