SELECT undertone, count(*) AS review_count FROM review_mart GROUP BY undertone
