SELECT seller_id, month, count(DISTINCT order_id) AS delivered_orders,
       count(DISTINCT order_id) FILTER (is_late) AS late_orders,
       CAST((2 * CAST(count(DISTINCT order_id) FILTER (is_late) AS HUGEINT) * 10000 + count(DISTINCT order_id))
            // (2 * count(DISTINCT order_id)) AS DOUBLE) / 100 AS late_pct
FROM order_items
JOIN (SELECT order_id, is_late, CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month
      FROM silver_orders WHERE order_status = 'delivered') USING (order_id)
GROUP BY seller_id, month
