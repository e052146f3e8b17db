WITH keys (table_name, column_name, key_value, id) AS (
    SELECT 'bronze_category', 'id', id::VARCHAR, id FROM bronze_category
    UNION ALL SELECT 'bronze_product', 'id', id::VARCHAR, id FROM bronze_product
    UNION ALL SELECT 'bronze_review', 'id', id::VARCHAR, id FROM bronze_review
    UNION ALL SELECT 'bronze_category', 'category_url', category_url, id FROM bronze_category
    UNION ALL SELECT 'bronze_product', 'product_url', product_url, id FROM bronze_product
)
SELECT table_name, column_name, key_value, count(*) AS row_count, min(id) AS first_id
FROM keys
GROUP BY table_name, column_name, key_value
HAVING CASE WHEN key_value IS NULL THEN column_name = 'id' ELSE count(*) > 1 END
