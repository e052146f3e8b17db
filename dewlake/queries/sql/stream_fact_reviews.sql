SELECT * FROM fact_product_review
