SELECT c.customer_state,
       CASE WHEN count(f.delivery_time_days) > 0 THEN
         CAST(sign(sum(f.delivery_time_days))
              * ((2 * abs(CAST(sum(f.delivery_time_days) AS HUGEINT)) * 10 + count(f.delivery_time_days))
                 // (2 * count(f.delivery_time_days))) AS DOUBLE) / 10
       END AS avg_days
FROM fact_orders f JOIN dim_customers c ON f.customer_unique_id = c.customer_unique_id
WHERE f.order_status = 'delivered'
GROUP BY 1
ORDER BY avg_days DESC NULLS FIRST, 1
LIMIT 15
