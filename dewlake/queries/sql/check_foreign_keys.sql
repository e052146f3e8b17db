WITH unmatched (layer, table_name, id, missing_id) AS (
    SELECT 'bronze', 'product', id, category_id FROM bronze_product ANTI JOIN bronze_category c ON c.id = category_id
    UNION ALL
    SELECT 'bronze', 'review', id, product_id FROM bronze_review ANTI JOIN bronze_product p ON p.id = product_id
    UNION ALL
    SELECT 'silver', 'product', id, category_id FROM silver_product ANTI JOIN silver_category c ON c.id = category_id
    UNION ALL
    SELECT 'silver', 'review', id, product_id FROM silver_review ANTI JOIN silver_product p ON p.id = product_id
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
