SELECT id, review_text, rating, review_date FROM silver_review
