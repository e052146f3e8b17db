WITH listed AS (
    SELECT * FROM silver_product WHERE rating IS NOT NULL AND category_id IN (SELECT id FROM silver_category)
)
SELECT category_id, 'top' AS pick,
    row_number() OVER (PARTITION BY category_id ORDER BY rating DESC, reviews DESC NULLS LAST, id)::INTEGER AS place,
    id AS product_id, rating AS listed_rating, reviews AS listed_reviews, price
FROM listed
QUALIFY place <= 3
UNION ALL
SELECT category_id, 'cheapest', 1, id, rating, reviews, price
FROM listed
WHERE rating > 4.5 AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY price, rating DESC, id) = 1
