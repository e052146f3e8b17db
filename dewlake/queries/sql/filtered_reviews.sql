SELECT review_id, product_id, category_id, rating, platform, skin_type, skin_tone, undertone, review_date
FROM review_mart
WHERE platform IN ('E-commerce', 'Official Website') AND skin_type IN ('Oily', 'Combination')
    AND skin_tone IN ('Light', 'Medium') AND undertone IN ('Warm', 'Neutral')
    AND review_date BETWEEN DATE '2024-07-01' AND DATE '2025-03-15'
