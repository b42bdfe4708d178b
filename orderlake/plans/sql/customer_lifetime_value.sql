SELECT customer_unique_id, count(DISTINCT order_id) AS orders,
       coalesce((SELECT CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE)
                 FROM (SELECT DISTINCT order_id, total_revenue FROM fact_orders d
                       WHERE d.customer_unique_id = f.customer_unique_id
                         AND d.order_status = 'delivered')), 0) AS delivered_revenue,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM fact_orders f WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
