SELECT seller_id, lines, orders, revenue, freight, late_orders,
       CASE WHEN n > 0 THEN CAST((2 * CAST(s AS HUGEINT) * 100 + n) // (2 * n) AS DOUBLE) / 100 END
           AS avg_review_score
FROM (SELECT seller_id, count(*) AS lines,
             CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
             CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight
      FROM silver_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id)
JOIN (SELECT seller_id, count(order_id) AS orders,
             count_if(order_id IN (SELECT order_id FROM fact_orders
                                   WHERE is_late AND order_id IS NOT NULL)) AS late_orders,
             sum(review_score) AS s, count(review_score) AS n
      FROM (SELECT DISTINCT seller_id, order_id FROM silver_order_items)
      LEFT JOIN review_rollup USING (order_id) GROUP BY seller_id) USING (seller_id)
