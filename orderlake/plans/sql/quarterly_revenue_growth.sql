WITH quarters AS (
  SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
         CAST(quarter(order_purchase_timestamp) AS INTEGER) AS quarter,
         CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) * 100 AS HUGEINT) AS cents
  FROM fact_orders WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY ALL)
SELECT q.year, q.quarter, q.cents / 100 AS revenue, p.cents / 100 AS prev_year_revenue,
       CASE WHEN p.cents <> 0 THEN
         CAST((2 * q.cents * 100 + p.cents) // (2 * p.cents) AS DOUBLE) / 100 END AS growth_ratio
FROM quarters q LEFT JOIN quarters p ON p.year = q.year - 1 AND p.quarter = q.quarter
