SELECT review_id, product_id, category_id, f.rating, thumb, f.review_date, category_name, category_url, product_name,
    brand_name, price, product_url, review_text
FROM fact_product_review f
JOIN dim_category c ON c.id = category_id
JOIN dim_product p ON p.id = product_id
JOIN dim_review r ON r.id = review_id
