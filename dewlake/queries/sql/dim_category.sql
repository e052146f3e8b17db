SELECT id, category_name, category_url FROM silver_category
