WITH lost (table_name, column_name, content) AS (
    SELECT 'product', 'price', price FROM bronze_product
    WHERE NOT regexp_full_match(regexp_replace(price, 'Rp\.[ \t\n\v\f\r]?|\.', '', 'g'), '[0-9]{1,18}')
    UNION ALL
    SELECT 'product', 'rating', rating FROM bronze_product WHERE NOT regexp_full_match(rating, '[0-9](\.[0-9]{1,2})?')
    UNION ALL
    SELECT 'product', 'reviews', reviews FROM bronze_product
    WHERE length(regexp_extract(reviews, '\(([0-9]+)\)', 1)) NOT BETWEEN 1 AND 18
    UNION ALL
    SELECT 'review', 'review_date', date_text FROM resolve_review_date
    WHERE date_text IS NOT NULL AND review_date IS NULL AND CASE
        WHEN contains(date_text, 'a day ago') THEN false
        WHEN regexp_matches(date_text, '[0-9] days ago')
            THEN regexp_extract(date_text, '([0-9]+) days ago', 1)::DOUBLE > 99999
        ELSE NOT regexp_matches(date_text, '[0-9] hours ago') END
)
SELECT table_name, column_name, regexp_replace(content, '[0-9]+', '9', 'g') AS shape, count(*) AS row_count,
    min(content) AS example
FROM lost
GROUP BY ALL
