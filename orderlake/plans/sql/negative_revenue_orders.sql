SELECT order_id, total_revenue FROM fact_orders WHERE total_revenue < 0
