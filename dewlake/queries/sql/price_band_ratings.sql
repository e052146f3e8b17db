WITH banded AS (
    SELECT id, category_id, price,
        1 + 4 * (rank() OVER (PARTITION BY category_id ORDER BY price) - 1) // count(*) OVER (PARTITION BY category_id)
            AS band
    FROM silver_product
    WHERE price IS NOT NULL AND category_id IN (SELECT id FROM silver_category)
)
SELECT b.category_id, band::INTEGER AS band, count(DISTINCT id) AS product_count, min(price) AS min_price,
    max(price) AS max_price, count(review_id) AS review_count, avg(rating) AS avg_rating
FROM banded b
LEFT JOIN fact_product_review ON product_id = id
GROUP BY b.category_id, b.band
