WITH categories AS (
    SELECT id, min(id) OVER (PARTITION BY category_name, category_url) AS kept_id FROM comparable_categories
), products AS (
    SELECT id, min(id) OVER (PARTITION BY brand_name, product_name, price_text, product_url) AS kept_id
    FROM comparable_products
)
SELECT 'category' AS table_name, id, kept_id,
    (SELECT count(*) FROM bronze_product WHERE category_id = c.id) AS stranded_rows
FROM categories c
WHERE id <> kept_id
UNION ALL
SELECT 'product', id, kept_id, (SELECT count(*) FROM bronze_review WHERE product_id = p.id)
FROM products p
WHERE id <> kept_id
