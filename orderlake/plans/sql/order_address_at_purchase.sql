WITH homes AS (
  SELECT customer_unique_id, order_purchase_timestamp AS at, order_id, customer_city, customer_state,
         row_number() OVER (PARTITION BY customer_unique_id, order_purchase_timestamp
                            ORDER BY order_id DESC, customer_city COLLATE "C" DESC NULLS LAST,
                                     customer_state COLLATE "C" DESC NULLS LAST) AS place
  FROM silver_orders JOIN silver_customers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL)
SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp, h.customer_city, h.customer_state
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
             order_delivered_customer_date DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST,
             order_status COLLATE "C" DESC NULLS LAST, customer_id DESC NULLS LAST) AS version
      FROM silver_orders) o
LEFT JOIN (SELECT customer_id, max(customer_unique_id) AS customer_unique_id
           FROM customers GROUP BY customer_id) c ON o.customer_id = c.customer_id
LEFT JOIN homes h ON h.place = 1 AND h.customer_unique_id = c.customer_unique_id
  AND h.at = o.order_purchase_timestamp
WHERE o.version = 1
