SELECT coalesce(m.platform, 'All') AS platform, coalesce(m.skin_type, 'All') AS skin_type,
    coalesce(m.skin_tone, 'All') AS skin_tone, coalesce(m.undertone, 'All') AS undertone,
    count(*) AS total_reviews, count(DISTINCT product_id) AS total_products,
    count(DISTINCT category_id) AS total_categories, avg(rating) AS avg_rating
FROM review_mart m
GROUP BY CUBE (m.platform, m.skin_type, m.skin_tone, m.undertone)
HAVING count(*) > 0
