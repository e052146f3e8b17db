SELECT product_url, min(id) AS product_id FROM bronze_product GROUP BY product_url
