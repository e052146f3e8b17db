SELECT r.*, category_name, brand_name, product_name, price
FROM product_rating r
JOIN silver_product p ON p.id = r.product_id
JOIN silver_category c ON c.id = r.category_id
