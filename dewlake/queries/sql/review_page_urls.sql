SELECT DISTINCT product_url, 1 AS page_no, product_url
    || '?cat=&cat_id=0&age_range=&skin_type=&skin_tone=&skin_undertone=&hair_texture=&hair_type=&order=newest&page=1'
    AS url
FROM scraped_products
WHERE product_url IS NOT NULL
