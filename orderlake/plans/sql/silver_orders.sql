SELECT *,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS BIGINT) AS delivery_time_days,
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late,
       CAST(date_diff('hour', date_trunc('hour', order_purchase_timestamp),
                      date_trunc('hour', order_approved_at)) AS BIGINT) AS approval_time_hours
FROM shop_orders
