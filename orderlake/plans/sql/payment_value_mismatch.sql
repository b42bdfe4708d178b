SELECT order_id, CAST(item AS DOUBLE) AS item_value, CAST(paid AS DOUBLE) AS paid_value,
       CAST(paid - item AS DOUBLE) AS difference
FROM (SELECT order_id, sum(coalesce(CAST(price AS DECIMAL(18,2)), 0)
                           + coalesce(CAST(freight_value AS DECIMAL(18,2)), 0)) AS item
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
JOIN (SELECT order_id, coalesce(sum(CAST(payment_value AS DECIMAL(18,2))), 0) AS paid
      FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id) USING (order_id)
WHERE abs(paid - item) > 0.01
