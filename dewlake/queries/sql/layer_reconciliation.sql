SELECT r.created_at::DATE AS load_date, count(*) AS bronze_reviews,
    count(*) - count(r.product_id) AS null_product,
    count(r.product_id) - count(b.id) AS unknown_product,
    count(b.id) - count(p.id) AS repeated_product,
    count(p.id) - count(c.id) AS lost_category,
    count(c.id) AS fact_reviews
FROM bronze_review r
LEFT JOIN bronze_product b ON b.id = r.product_id
LEFT JOIN silver_product p ON p.id = r.product_id
LEFT JOIN silver_category c ON c.id = p.category_id
GROUP BY load_date
