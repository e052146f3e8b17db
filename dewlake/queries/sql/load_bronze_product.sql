WITH inserted AS (
    SELECT *
    FROM fitting_products
    JOIN (SELECT category_url, min(id) AS category_id FROM bronze_category GROUP BY category_url) USING (category_url)
    ANTI JOIN bronze_product USING (product_url)
    QUALIFY product_url IS NULL OR row_number() OVER (PARTITION BY product_url ORDER BY batch_ts, seq) = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM bronze_product) + row_number() OVER (ORDER BY batch_ts, seq) AS id,
    product_name, brand_name, rating, reviews, price, product_url, category_id, batch_ts AS created_at
FROM inserted
