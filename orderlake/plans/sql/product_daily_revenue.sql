SELECT product_id, day, count(*) AS lines, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM order_items
JOIN (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS day FROM shop_orders
      WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL) USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, day
