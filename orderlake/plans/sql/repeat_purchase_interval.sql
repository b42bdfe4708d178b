SELECT customer_state, count(DISTINCT customer_unique_id) AS people, count(*) AS intervals,
       CAST((2 * CAST(sum(days) AS HUGEINT) * 10 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_days,
       CAST(median(days) AS DOUBLE) AS median_days
FROM (SELECT customer_unique_id, date_diff('day', CAST(lag(t) OVER w AS DATE), CAST(t AS DATE)) AS days
      FROM (SELECT c.customer_unique_id, o.order_id, min(o.order_purchase_timestamp) AS t
            FROM shop_orders o JOIN customers c USING (customer_id)
            WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
            GROUP BY ALL)
      WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t, order_id))
JOIN dim_customers USING (customer_unique_id)
WHERE days IS NOT NULL GROUP BY customer_state
