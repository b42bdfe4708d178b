SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month, count(*) AS orders,
       avg((epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3.6e9) AS approval_hours,
       avg((epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3.6e9) AS carrier_hours,
       avg((epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 3.6e9)
           AS last_mile_hours
FROM (SELECT DISTINCT * FROM shop_orders
      WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL)
GROUP BY month
