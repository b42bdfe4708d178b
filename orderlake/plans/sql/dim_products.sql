SELECT * FROM silver_products WHERE product_id IS NOT NULL
