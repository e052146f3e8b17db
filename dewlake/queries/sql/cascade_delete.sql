WITH gone_categories AS (
    SELECT id FROM bronze_category WHERE contains(category_url, '/products/mask/')
), gone_products AS (
    SELECT id FROM bronze_product WHERE category_id IN (SELECT id FROM gone_categories)
)
SELECT 'category' AS table_name, id, NULL::BIGINT AS parent_id FROM bronze_category ANTI JOIN gone_categories USING (id)
UNION ALL SELECT 'product', id, category_id FROM bronze_product ANTI JOIN gone_products USING (id)
UNION ALL SELECT 'review', id, product_id FROM bronze_review ANTI JOIN gone_products p ON p.id = product_id
