WITH kept AS (
    SELECT DISTINCT *
    FROM scraped_categories
    WHERE coalesce(length(category_name), 0) <= 255
    QUALIFY category_url IS NULL OR seq = min(seq) OVER (PARTITION BY batch_ts, category_url)
)
SELECT row_number() OVER (PARTITION BY batch_ts ORDER BY seq) AS id, category_name, category_url, batch_ts AS created_at
FROM kept
