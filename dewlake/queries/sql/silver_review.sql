SELECT id, product_id, reviewer_name, reviewer_age, coalesce(rating, 0) AS rating,
    CASE WHEN thumb = 'thumb_up' THEN 1 ELSE 0 END AS thumb,
    review_text, skin_type, skin_tone, undertone, usage_period, p.purchase_point, platform, d.review_date
FROM bronze_review
JOIN reviewer_skin_profile USING (id)
JOIN purchase_platform p USING (id)
JOIN resolve_review_date d USING (id)
