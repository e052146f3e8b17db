WITH daily AS (
    SELECT product_id, review_date, count(*) AS review_count, count(*) FILTER (rating = 5) / count(*) AS five_star_share
    FROM distinct_reviews
    WHERE product_id IS NOT NULL AND review_date IS NOT NULL
    GROUP BY product_id, review_date
)
SELECT d.product_id, d.review_date, d.review_count, coalesce(sum(e.review_count), 0)::BIGINT AS prior_count,
    d.five_star_share
FROM daily d
LEFT JOIN daily e ON e.product_id = d.product_id AND d.review_date - e.review_date BETWEEN 1 AND 28
WHERE d.review_count >= 5
GROUP BY d.product_id, d.review_date, d.review_count, d.five_star_share
HAVING d.review_count > prior_count
