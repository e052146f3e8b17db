WITH activity AS (
    SELECT reviewer_name, count(*) AS review_count, count(DISTINCT product_id) AS product_count,
        avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
        min(review_date) AS first_review, max(review_date) AS last_review
    FROM distinct_reviews
    WHERE reviewer_name <> ''
    GROUP BY reviewer_name
), latest AS (
    SELECT id
    FROM bronze_review
    QUALIFY row_number() OVER (PARTITION BY reviewer_name ORDER BY created_at DESC NULLS LAST, id DESC) = 1
)
SELECT a.*, reviewer_age, skin_type, skin_tone, undertone
FROM latest
JOIN silver_review USING (id)
JOIN activity a USING (reviewer_name)
