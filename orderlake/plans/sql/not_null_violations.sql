SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS failures FROM fact_orders
UNION ALL SELECT 'fact_orders', 'customer_id', count(*) - count(customer_id) FROM fact_orders
UNION ALL SELECT 'fact_orders', 'order_status', count(*) - count(order_status) FROM fact_orders
UNION ALL SELECT 'fact_orders', 'total_revenue', count(*) - count(total_revenue) FROM fact_orders
UNION ALL SELECT 'dim_customers', 'customer_unique_id', count(*) - count(customer_unique_id) FROM dim_customers
UNION ALL SELECT 'dim_customers', 'customer_state', count(*) - count(customer_state) FROM dim_customers
UNION ALL SELECT 'dim_products', 'product_id', count(*) - count(product_id) FROM dim_products
UNION ALL SELECT 'dim_sellers', 'seller_id', count(*) - count(seller_id) FROM dim_sellers
