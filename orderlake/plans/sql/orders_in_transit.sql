WITH spans AS (
  SELECT c.customer_state, CAST(order_delivered_carrier_date AS DATE) AS begins,
         CAST(order_delivered_customer_date AS DATE) AS ends,
         CAST(order_estimated_delivery_date AS DATE) AS due
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
             order_delivered_customer_date DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST,
             order_status COLLATE "C" DESC NULLS LAST, customer_id DESC NULLS LAST) AS version
      FROM silver_orders) o
  LEFT JOIN (SELECT customer_id, min(customer_state COLLATE "C") AS customer_state
           FROM silver_customers GROUP BY customer_id) c ON o.customer_id = c.customer_id
  WHERE version = 1 AND order_delivered_carrier_date IS NOT NULL
    AND order_status IS DISTINCT FROM 'canceled'
    AND NOT (order_status IS NOT DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(begins) FROM spans),
                                     (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM shop_orders),
                                     INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, customer_state, count(*) AS in_transit, count(*) FILTER (due <= day) AS overdue
FROM days JOIN spans ON begins <= day AND (ends IS NULL OR day < ends)
GROUP BY day, customer_state
