SELECT r.id AS review_id, product_id, category_id, category_name, brand_name, product_name, price, r.rating, thumb,
    review_date, reviewer_name, reviewer_age, skin_type, skin_tone, undertone, usage_period, platform
FROM silver_category c
JOIN silver_product p ON p.category_id = c.id
JOIN silver_review r ON r.product_id = p.id
