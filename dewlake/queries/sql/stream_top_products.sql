SELECT category_id, place, product_id, avg_rating, review_count FROM top_products_per_category
