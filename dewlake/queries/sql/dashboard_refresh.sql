WITH shown AS (
    SELECT * FROM review_mart SEMI JOIN filtered_reviews USING (review_id)
), rated AS (
    SELECT category_id, product_id, price, count(*) AS n, sum(rating) / count(*) AS mean FROM shown GROUP BY ALL
), bars AS (
    SELECT unnest(['undertone', 'skin_tone', 'skin_type', 'usage_period', 'rating', 'reviewer_age']) AS tile,
        unnest([undertone, skin_tone, skin_type, usage_period, rating::VARCHAR, reviewer_age]) AS label
    FROM shown
), best AS (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY mean DESC, n DESC, product_id) AS place FROM rated
)
SELECT tile, label, NULL::BIGINT AS category_id, NULL::BIGINT AS product_id, count(*) AS amount
FROM bars
GROUP BY tile, label
UNION ALL SELECT 'total_reviews', NULL, NULL, NULL, count(*) FROM shown
UNION ALL SELECT 'total_products', NULL, NULL, NULL, count(DISTINCT product_id) FROM shown
UNION ALL SELECT 'total_categories', NULL, NULL, NULL, count(DISTINCT category_id) FROM shown
UNION ALL SELECT 'top_product', place::VARCHAR, category_id, product_id, n FROM best WHERE place <= 3
UNION ALL
SELECT 'cheapest_high_rated', '1', category_id, product_id, n
FROM rated
WHERE mean > 4.5 AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY price, mean DESC, product_id) = 1
