SELECT reviewer_age, count(*) AS review_count FROM review_mart GROUP BY reviewer_age
