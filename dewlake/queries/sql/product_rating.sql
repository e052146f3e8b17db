SELECT product_id, category_id, count(*) AS review_count, sum(rating) / count(*) AS avg_rating,
    sum(thumb) / count(*) AS thumb_share
FROM review_mart
GROUP BY product_id, category_id
