WITH unified AS (
    SELECT id, coalesce(
        [s FOR s IN ['FD Flash Sale', 'Borma', 'Lazada'] IF contains(lower(purchase_point), lower(s))][1],
        purchase_point) AS store
    FROM bronze_review
)
SELECT id, store AS purchase_point, CASE
    WHEN regexp_matches(store, 'lazada|bukalapak|shopee|jd.id|blibli.com', 'i') THEN 'E-commerce'
    WHEN regexp_matches(store, 'carrefour|giant|hypermart', 'i') THEN 'Supermarket'
    WHEN regexp_matches(store, 'brand website|official brand store', 'i') THEN 'Official Website'
    WHEN regexp_matches(store, 'beauty fest|azarine event|daily event', 'i') THEN 'Event'
    ELSE 'Other' END AS platform
FROM unified
