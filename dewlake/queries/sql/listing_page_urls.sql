SELECT DISTINCT category_url, 1 AS page_no, category_url || '?page=1' AS url
FROM scraped_categories
WHERE category_url IS NOT NULL
