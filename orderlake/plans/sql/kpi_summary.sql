SELECT CAST(round(sum(CAST(total_revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS total_customers,
       CASE WHEN count(delivery_time_days) > 0 THEN
         CAST(sign(sum(delivery_time_days)) * ((2 * abs(CAST(sum(delivery_time_days) AS HUGEINT)) * 10
              + count(delivery_time_days)) // (2 * count(delivery_time_days))) AS DOUBLE) / 10
       END AS avg_delivery_days,
       CASE WHEN count(*) > 0 THEN
         CAST((2 * CAST(count_if(is_late) AS HUGEINT) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10
       END AS late_pct,
       CASE WHEN count(review_score) > 0 THEN
         CAST((2 * CAST(sum(review_score) AS HUGEINT) * 100 + count(review_score))
              // (2 * count(review_score)) AS DOUBLE) / 100
       END AS avg_review_score
FROM fact_orders WHERE order_status = 'delivered'
