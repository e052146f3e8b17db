WITH sightings AS (
    SELECT product_url, batch_ts, price, row_number() OVER (PARTITION BY product_url ORDER BY batch_ts)
        - row_number() OVER (PARTITION BY product_url, price ORDER BY batch_ts) AS run
    FROM priced_catalogs
    WHERE price IS NOT NULL
), runs AS (
    SELECT product_url, price, min(batch_ts) AS valid_from, count(*) AS n
    FROM sightings
    GROUP BY product_url, price, run
)
SELECT product_url, valid_from, lead(valid_from) OVER in_time AS valid_to, price,
    lag(price) OVER in_time AS previous_price, n AS sightings
FROM runs
WINDOW in_time AS (PARTITION BY product_url ORDER BY valid_from)
