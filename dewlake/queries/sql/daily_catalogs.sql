SELECT *
FROM scraped_products
WHERE product_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_url, batch_ts ORDER BY seq) = 1
