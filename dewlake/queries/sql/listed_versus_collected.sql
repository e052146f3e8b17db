WITH gathered AS (
    SELECT product_id, sum(copies)::BIGINT AS n_rows, count(*) AS n,
        sum(rating) FILTER (rating BETWEEN 1 AND 5) AS stars, count(*) FILTER (rating BETWEEN 1 AND 5) AS rated
    FROM distinct_reviews
    GROUP BY product_id
)
SELECT id AS product_id, rating AS listed_rating, reviews AS listed_reviews, coalesce(n_rows, 0) AS stored_rows,
    coalesce(n, 0) AS collected, stars / rated AS collected_rating, coalesce(n, 0) / nullif(reviews, 0) AS coverage,
    abs(100 * stars - (100 * rating)::BIGINT * rated) > 50 * rated AS rating_differs
FROM silver_product
LEFT JOIN gathered g ON g.product_id = id
