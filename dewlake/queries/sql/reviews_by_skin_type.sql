SELECT skin_type, count(*) AS review_count FROM review_mart GROUP BY skin_type
