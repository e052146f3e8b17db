SELECT usage_period, count(*) AS review_count FROM review_mart GROUP BY usage_period
