SELECT order_status, count(*) AS total FROM fact_orders GROUP BY order_status
