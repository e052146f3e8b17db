SELECT *
FROM fitting_products
SEMI JOIN fitting_categories USING (batch_ts, category_url)
QUALIFY product_url IS NULL OR seq = min(seq) OVER (PARTITION BY batch_ts, product_url)
