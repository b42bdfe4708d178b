SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month,
       CAST(round(sum(CAST(total_revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders
FROM fact_orders WHERE order_status = 'delivered'
GROUP BY 1
