SELECT 'category' AS table_name, (SELECT count(*) FROM bronze_category) AS bronze_rows, count(*) AS silver_rows,
    0::BIGINT AS orphan_rows, count(*) FILTER (coalesce(category_name, '') = '') AS incomplete_rows
FROM silver_category
UNION ALL
SELECT 'product', (SELECT count(*) FROM bronze_product), count(*),
    count(category_id) FILTER (category_id NOT IN (SELECT id FROM silver_category)), count(*) - count(price)
FROM silver_product
UNION ALL
SELECT 'review', (SELECT count(*) FROM bronze_review), count(*),
    count(product_id) FILTER (product_id NOT IN (SELECT id FROM silver_product)), count(*) - count(review_date)
FROM silver_review
