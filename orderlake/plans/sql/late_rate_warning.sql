SELECT late_pct FROM (
  SELECT CAST((2 * CAST(count_if(is_late) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE)
         / 100 AS late_pct
  FROM fact_orders WHERE order_status = 'delivered' HAVING count(*) > 0)
WHERE late_pct > 10
