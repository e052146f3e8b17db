SELECT product_url, category_url, min(batch_ts) AS first_seen, max(batch_ts) AS last_seen,
    count(DISTINCT batch_ts) AS batch_count,
    row_number() OVER (PARTITION BY product_url ORDER BY min((batch_ts, seq))) = 1 AS is_primary,
    count(*) OVER (PARTITION BY product_url) AS category_count
FROM scraped_products
WHERE product_url IS NOT NULL AND category_url IS NOT NULL
GROUP BY product_url, category_url
