SELECT category_id, category_name, product_id, brand_name, product_name, price, avg_rating, review_count
FROM rated_products
WHERE avg_rating > 4.5 AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY price, avg_rating DESC, product_id) = 1
