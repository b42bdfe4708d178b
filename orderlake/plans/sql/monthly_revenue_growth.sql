WITH months AS (
  SELECT date_trunc('month', order_purchase_timestamp) AS month,
         CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) * 100 AS HUGEINT) AS cents
  FROM fact_orders WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY month)
SELECT CAST(m.month AS TIMESTAMP) AS month, m.cents / 100 AS revenue, p.cents / 100 AS prev_revenue,
       CASE WHEN p.cents <> 0 THEN
         CAST(sign(m.cents - p.cents) * ((2 * abs(m.cents - p.cents) * 10000 + p.cents) // (2 * p.cents)) AS DOUBLE)
             / 100 END AS growth_pct
FROM months m LEFT JOIN months p ON p.month = m.month - INTERVAL 1 MONTH
