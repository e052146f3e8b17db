WITH categories AS (
    SELECT 'scraped_categories' AS table_name, seq AS row_id, category_name FROM scraped_categories
    UNION ALL SELECT 'bronze_category', id, category_name FROM bronze_category
), products AS (
    SELECT 'scraped_products' AS table_name, seq AS row_id, * FROM scraped_products
    UNION ALL BY NAME SELECT 'bronze_product' AS table_name, id AS row_id, * FROM bronze_product
), reviews AS (
    SELECT 'scraped_reviews' AS table_name, seq AS row_id, * FROM scraped_reviews
    UNION ALL BY NAME SELECT 'bronze_review' AS table_name, id AS row_id, * FROM bronze_review
), cells (table_name, row_id, column_name, content, max_length) AS (
    SELECT table_name, row_id, 'category_name', category_name, 255 FROM categories
    UNION ALL
    SELECT table_name, row_id, unnest(['product_name', 'brand_name', 'rating', 'reviews', 'price']),
        unnest([product_name, brand_name, rating, reviews, price]), unnest([255, 255, 50, 50, 50])
    FROM products
    UNION ALL
    SELECT table_name, row_id,
        unnest(['reviewer_name', 'usage_period', 'purchase_point', 'review_date', 'reviewer_age', 'thumb']),
        unnest([reviewer_name, usage_period, purchase_point, review_date, reviewer_age, thumb]),
        unnest([255, 100, 100, 100, 50, 50])
    FROM reviews
)
SELECT DISTINCT table_name, row_id, column_name, length(content)::INTEGER AS actual_length, max_length
FROM cells
WHERE length(content) > max_length
