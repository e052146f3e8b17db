SELECT id, rating, product_url, category_id,
    coalesce(nullif(product_name, ''), upper(string_split(product_url, '/')[-1])) AS product_name,
    coalesce(nullif(brand_name, ''), upper(string_split(product_url, '/')[-2])) AS brand_name,
    regexp_extract(reviews, '\(([0-9]+)\)', 1) AS count_text,
    regexp_replace(price, 'Rp\.[ \t\n\v\f\r]?|\.', '', 'g') AS price_text
FROM bronze_product
