SELECT seq, batch_ts, product_id, reviewer_name, rating, review_text
FROM scraped_reviews s
JOIN product_ids_by_url p USING (product_url)
WHERE NOT EXISTS (
    SELECT 1 FROM bronze_review b
    WHERE b.product_id = p.product_id AND b.reviewer_name IS NOT DISTINCT FROM s.reviewer_name
        AND b.rating IS NOT DISTINCT FROM s.rating AND b.review_text IS NOT DISTINCT FROM s.review_text
)
QUALIFY row_number() OVER (PARTITION BY product_id, reviewer_name, rating, review_text ORDER BY batch_ts, seq) = 1
