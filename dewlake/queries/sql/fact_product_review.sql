SELECT product_id, review_id, category_id, rating, thumb, review_date FROM review_mart
