SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, order_id AS value, count(*) AS occurrences
FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'dim_customers', 'customer_unique_id', customer_unique_id, count(*)
FROM dim_customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING count(*) > 1
UNION ALL SELECT 'dim_products', 'product_id', product_id, count(*)
FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'dim_sellers', 'seller_id', seller_id, count(*)
FROM dim_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
