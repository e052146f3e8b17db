SELECT count(DISTINCT product_id) AS total_products, count(DISTINCT category_id) AS total_categories,
    count(*) AS total_reviews
FROM review_mart
