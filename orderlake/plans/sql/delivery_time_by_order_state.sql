SELECT customer_state, count(*) AS orders,
       CASE WHEN count(delivery_time_days) > 0 THEN
         CAST(sign(sum(delivery_time_days))
              * ((2 * abs(CAST(sum(delivery_time_days) AS HUGEINT)) * 10 + count(delivery_time_days))
                 // (2 * count(delivery_time_days))) AS DOUBLE) / 10 END AS avg_days,
       count_if(is_late) AS late_orders,
       CAST((2 * CAST(count_if(is_late) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE)
           / 100 AS late_pct
FROM obt_orders WHERE order_status = 'delivered'
GROUP BY customer_state
