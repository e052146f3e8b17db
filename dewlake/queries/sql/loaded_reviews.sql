SELECT *, row_number() OVER (ORDER BY batch_ts, seq) AS review_id
FROM fitting_reviews
SEMI JOIN loaded_products USING (batch_ts, product_url)
