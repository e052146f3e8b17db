WITH branded AS (
    SELECT id, price, trim(replace(upper(brand_name), '-', ' '), ' ') AS brand FROM silver_product
), ranges AS (
    SELECT brand, count(*) AS product_count, median(price) AS median_price FROM branded GROUP BY brand
), opinions AS (
    SELECT brand, count(review_id) AS review_count, avg(rating) AS avg_rating, avg(thumb) AS thumb_share
    FROM branded
    LEFT JOIN fact_product_review ON product_id = id
    GROUP BY brand
)
SELECT r.*, review_count, avg_rating, thumb_share
FROM ranges r
JOIN opinions o ON r.brand IS NOT DISTINCT FROM o.brand
