WITH aged AS (
    SELECT category_id, product_id, (SELECT max(created_at)::DATE FROM bronze_review) - review_date AS age
    FROM review_mart
), counted AS (
    SELECT category_id, product_id, count(*) FILTER (age BETWEEN 0 AND 29) AS recent_count,
        count(*) FILTER (age BETWEEN 30 AND 59) AS previous_count, recent_count - previous_count AS growth
    FROM aged
    GROUP BY category_id, product_id
)
SELECT category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY growth DESC, recent_count DESC, product_id)::INTEGER AS place,
    product_id, recent_count, previous_count, growth
FROM counted
WHERE growth > 0
QUALIFY place <= 10
