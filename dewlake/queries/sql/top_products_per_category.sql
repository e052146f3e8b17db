SELECT category_id, category_name,
    row_number() OVER (PARTITION BY category_id ORDER BY avg_rating DESC, review_count DESC, product_id)::INTEGER
        AS place,
    product_id, brand_name, product_name, avg_rating, review_count
FROM rated_products
QUALIFY place <= 3
