SELECT created_at::DATE AS load_date, count(*) AS review_count,
    count(*) FILTER (skin_type = 'Unknown') / count(*) AS unknown_skin_type,
    count(*) FILTER (skin_tone = 'Unknown') / count(*) AS unknown_skin_tone,
    count(*) FILTER (undertone = 'Unknown') / count(*) AS unknown_undertone,
    count(*) FILTER (platform = 'Other') / count(*) AS other_platform,
    count(*) FILTER (s.review_date IS NULL) / count(*) AS no_date,
    count(*) FILTER (s.rating NOT BETWEEN 1 AND 5) / count(*) AS invalid_rating,
    count(*) FILTER (coalesce(b.thumb, '') NOT IN ('thumb_up', 'thumb_down')) / count(*) AS no_thumb
FROM bronze_review b
JOIN silver_review s USING (id)
GROUP BY load_date
