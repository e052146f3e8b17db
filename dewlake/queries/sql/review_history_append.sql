SELECT created_at::DATE AS load_date, count(*) AS review_count, count(DISTINCT product_id) AS product_count,
    min(id) AS first_id, max(id) AS last_id
FROM bronze_review
GROUP BY load_date
