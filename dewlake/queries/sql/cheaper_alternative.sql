SELECT p.product_id, p.category_id, p.price, p.avg_rating,
    a.product_id AS alternative_id, a.price AS alternative_price, a.avg_rating AS alternative_rating
FROM rated_products p
LEFT JOIN rated_products a ON a.category_id = p.category_id AND a.price < p.price AND a.avg_rating > p.avg_rating
WHERE p.price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY a.avg_rating DESC, a.price, a.product_id) = 1
