WITH kept AS (
    SELECT * FROM bronze_product WHERE product_url IS NOT NULL QUALIFY id = min(id) OVER (PARTITION BY product_url)
), latest AS (
    SELECT * FROM daily_catalogs QUALIFY batch_ts = max(batch_ts) OVER (PARTITION BY product_url)
), new_ids AS (
    SELECT product_url,
        (SELECT coalesce(max(id), 0) FROM bronze_product) + row_number() OVER (ORDER BY min((batch_ts, seq))) AS id
    FROM daily_catalogs
    ANTI JOIN kept USING (product_url)
    GROUP BY product_url
)
SELECT product_url, coalesce(k.id, n.id) AS id, k.id AS stored_id,
    CASE WHEN k.id IS NULL THEN 'inserted' ELSE 'matched' END AS status,
    l.rating, l.reviews, l.price, batch_ts AS updated_at
FROM latest l
LEFT JOIN kept k USING (product_url)
LEFT JOIN new_ids n USING (product_url)
UNION ALL
SELECT product_url, id, id, 'untouched', rating, reviews, price, created_at
FROM kept
ANTI JOIN latest USING (product_url)
