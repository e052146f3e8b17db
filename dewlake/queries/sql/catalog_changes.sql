WITH steps AS (
    SELECT batch_ts AS later, lag(batch_ts) OVER (ORDER BY batch_ts) AS earlier
    FROM (SELECT DISTINCT batch_ts FROM scraped_products)
    QUALIFY earlier IS NOT NULL
)
SELECT later AS batch_ts, product_url,
    CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.price AS old_price, n.price AS new_price, o.rating AS old_rating, n.rating AS new_rating
FROM (SELECT * FROM daily_catalogs JOIN steps ON batch_ts = earlier) o
FULL JOIN (SELECT * FROM daily_catalogs JOIN steps ON batch_ts = later) n USING (later, product_url)
WHERE o.seq IS NULL OR n.seq IS NULL OR o.price IS DISTINCT FROM n.price OR o.rating IS DISTINCT FROM n.rating
