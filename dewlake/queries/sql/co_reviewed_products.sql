WITH reviewed AS (
    SELECT reviewer_name, product_id, count(*) OVER (PARTITION BY product_id) AS audience
    FROM review_mart
    WHERE reviewer_name <> ''
    GROUP BY reviewer_name, product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS shared_reviewers,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM reviewed a
    JOIN reviewed b ON a.reviewer_name = b.reviewer_name AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.audience, b.audience
    HAVING count(*) >= 2
)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, shared_reviewers DESC, other_id)::INTEGER
        AS place,
    other_id, shared_reviewers, similarity
FROM pairs
QUALIFY place <= 5
