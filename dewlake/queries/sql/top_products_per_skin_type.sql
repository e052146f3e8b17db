WITH rated AS (
    SELECT skin_type, category_id, product_id, sum(rating) / count(*) AS avg_rating, count(*) AS review_count
    FROM review_mart
    WHERE skin_type <> 'Unknown'
    GROUP BY ALL
)
SELECT skin_type, category_id, row_number() OVER (
        PARTITION BY skin_type, category_id ORDER BY avg_rating DESC, review_count DESC, product_id)::INTEGER AS place,
    product_id, avg_rating, review_count
FROM rated
QUALIFY place <= 3
