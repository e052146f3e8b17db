SELECT id AS review_id, lag(id) OVER loads AS previous_id, product_id, reviewer_name, created_at AS changed_at,
    lag(rating) OVER loads AS old_rating, rating AS new_rating,
    review_text IS DISTINCT FROM lag(review_text) OVER loads AS text_changed
FROM bronze_review
WHERE product_id IS NOT NULL AND created_at IS NOT NULL AND reviewer_name <> ''
WINDOW loads AS (PARTITION BY product_id, reviewer_name ORDER BY created_at, id)
QUALIFY previous_id IS NOT NULL AND (text_changed OR old_rating IS DISTINCT FROM new_rating)
