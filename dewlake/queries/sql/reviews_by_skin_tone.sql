SELECT skin_tone, count(*) AS review_count FROM review_mart GROUP BY skin_tone
