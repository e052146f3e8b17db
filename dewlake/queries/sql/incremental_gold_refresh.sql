WITH runs AS (
    SELECT batch_ts, lead(batch_ts) OVER (ORDER BY batch_ts) AS next_ts
    FROM (SELECT batch_ts FROM scraped_categories UNION SELECT batch_ts FROM scraped_products
        UNION SELECT batch_ts FROM scraped_reviews)
), facts AS (
    SELECT p.batch_ts, review_id, r.seq, p.category_url
    FROM loaded_reviews r
    JOIN loaded_products p ON p.product_url = r.product_url AND p.batch_ts >= r.batch_ts
), earlier AS (
    SELECT next_ts AS batch_ts, review_id, seq, category_url AS earlier_url
    FROM facts JOIN runs USING (batch_ts)
    WHERE next_ts IS NOT NULL
)
SELECT batch_ts, review_id,
    CASE WHEN earlier_url IS NULL THEN 'inserted' WHEN category_url IS NULL THEN 'deleted'
        ELSE 'moved' END AS change_kind,
    product_url, coalesce(category_url, earlier_url) AS category_url, rating, thumb, review_date
FROM (SELECT * FROM facts FULL JOIN earlier USING (batch_ts, review_id, seq))
JOIN scraped_review_values USING (seq)
WHERE category_url IS DISTINCT FROM earlier_url
