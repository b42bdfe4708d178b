WITH flows AS (
  SELECT s.seller_state, c.customer_state, o.order_id, o.delivery_time_days
  FROM (SELECT DISTINCT * FROM silver_order_items) i
  JOIN (SELECT DISTINCT * FROM silver_sellers) s ON i.seller_id = s.seller_id
  JOIN (SELECT DISTINCT * FROM silver_orders WHERE order_status = 'delivered') o ON i.order_id = o.order_id
  JOIN (SELECT DISTINCT * FROM silver_customers) c ON o.customer_id = c.customer_id),
days AS (
  SELECT seller_state, customer_state, sum(delivery_time_days) AS s, count(delivery_time_days) AS n
  FROM (SELECT DISTINCT * FROM flows) GROUP BY ALL)
SELECT f.seller_state, f.customer_state, count(*) AS lines, count(DISTINCT f.order_id) AS orders,
       any_value(CASE WHEN n > 0 THEN
         CAST(sign(s) * ((2 * abs(CAST(s AS HUGEINT)) * 10 + n) // (2 * n)) AS DOUBLE) / 10 END) AS avg_days
FROM flows f JOIN days d ON f.seller_state IS NOT DISTINCT FROM d.seller_state
                        AND f.customer_state IS NOT DISTINCT FROM d.customer_state
GROUP BY f.seller_state, f.customer_state
