SELECT seq, r.product_url, rating, review_date, p.price, p.valid_from AS price_since, latest.price AS latest_price
FROM scraped_review_values r
LEFT JOIN product_price_history p ON p.product_url = r.product_url AND p.valid_from::DATE <= review_date
LEFT JOIN product_price_history latest ON latest.product_url = r.product_url AND latest.valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY p.valid_from DESC) = 1
