SELECT DISTINCT *
FROM scraped_products
WHERE seq NOT IN (SELECT row_id FROM check_string_lengths WHERE table_name = 'scraped_products')
