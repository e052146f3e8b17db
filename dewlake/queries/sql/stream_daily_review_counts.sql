SELECT review_date, platform, count(*) AS review_count, sum(thumb)::BIGINT AS thumbs_up, avg(rating) AS avg_rating
FROM silver_review
WHERE review_date IS NOT NULL
GROUP BY review_date, platform
