SELECT product_url, seq, batch_ts, category_url,
    coalesce(nullif(brand_name, ''), upper(string_split(product_url, '/')[-2])) AS brand_name,
    coalesce(nullif(product_name, ''), upper(string_split(product_url, '/')[-1])) AS product_name,
    CASE WHEN regexp_full_match(rating, '[0-9](\.[0-9]{1,2})?') THEN rating::DECIMAL(3, 2) END AS rating,
    price, min(batch_ts) OVER (PARTITION BY product_url) AS first_seen
FROM priced_catalogs
QUALIFY batch_ts = max(batch_ts) OVER (PARTITION BY product_url)
