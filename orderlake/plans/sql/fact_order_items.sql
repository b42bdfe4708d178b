SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id, c.customer_unique_id,
       o.order_status, o.order_purchase_timestamp, o.delivery_time_days, o.is_late,
       i.price, i.freight_value, i.total_with_freight
FROM silver_order_items i
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
                    order_delivered_customer_date DESC NULLS LAST,
                    order_delivered_carrier_date DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                    order_purchase_timestamp DESC NULLS LAST,
                    order_estimated_delivery_date DESC NULLS LAST,
                    order_status COLLATE "C" DESC NULLS LAST, customer_id DESC NULLS LAST) AS version
           FROM silver_orders) o ON i.order_id = o.order_id AND o.version = 1
LEFT JOIN (SELECT customer_id, max(customer_unique_id) AS customer_unique_id
           FROM customers GROUP BY customer_id) c ON o.customer_id = c.customer_id
