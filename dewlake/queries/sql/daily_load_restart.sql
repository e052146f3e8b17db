WITH categories AS (
    SELECT * FROM fitting_categories
), products AS (
    SELECT * FROM fitting_products SEMI JOIN categories USING (batch_ts, category_url)
), accepted (table_name, seq, url, passed) AS (
    SELECT 'category', seq, category_url, true FROM categories
    UNION ALL SELECT 'product', seq, product_url, true FROM products
    UNION ALL SELECT 'review', seq, NULL, true FROM fitting_reviews SEMI JOIN products USING (batch_ts, product_url)
), delivered (table_name, seq, batch_ts) AS (
    SELECT 'category', seq, batch_ts FROM scraped_categories
    UNION SELECT 'product', seq, batch_ts FROM scraped_products
    UNION SELECT 'review', seq, batch_ts FROM scraped_reviews
), counts AS (
    SELECT batch_ts, table_name, count(seq) AS received, count(seq) - count(passed) AS rejected,
        count(url) - count(DISTINCT url) AS skipped, count(passed) - count(url) + count(DISTINCT url) AS "stored"
    FROM (SELECT DISTINCT batch_ts, unnest(['category', 'product', 'review']) AS table_name FROM delivered)
    LEFT JOIN delivered USING (batch_ts, table_name)
    LEFT JOIN accepted USING (table_name, seq)
    GROUP BY batch_ts, table_name
)
SELECT *, CASE WHEN table_name = 'review' THEN sum("stored") OVER (PARTITION BY table_name ORDER BY batch_ts)
    ELSE "stored" END::BIGINT AS table_rows
FROM counts
