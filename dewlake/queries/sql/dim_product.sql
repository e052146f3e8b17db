SELECT id, product_name, brand_name, price, product_url FROM silver_product
