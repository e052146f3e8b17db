SELECT (SELECT coalesce(max(id), 0) FROM bronze_review) + row_number() OVER (ORDER BY batch_ts, seq) AS id,
    product_id, reviewer_name, reviewer_age, reviewer_description, rating, thumb, review_text, usage_period,
    purchase_point, review_date, batch_ts AS created_at
FROM fitting_reviews
JOIN product_ids_by_url USING (product_url)
