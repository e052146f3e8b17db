SELECT lower(trim(p.purchase_point, ' ')) AS store, count(*) AS review_count,
    count(DISTINCT b.purchase_point) AS spellings, count(*) / (SELECT count(*) FROM bronze_review) AS review_share
FROM bronze_review b
JOIN purchase_platform p USING (id)
WHERE platform = 'Other'
GROUP BY store
