SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_approved_at, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       o.delivery_time_days, o.is_late, o.approval_time_hours,
       c.customer_unique_id, c.customer_city, c.customer_state,
       i.total_items, i.total_revenue, i.total_freight, i.total_order_value,
       i.has_high_value_item,
       p.payment_type_clean, p.is_installment, p.total_payment_value, p.payment_installments,
       r.review_score, r.sentiment, r.review_response_time_hours
FROM silver_orders o
LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
LEFT JOIN item_rollup i ON o.order_id = i.order_id
LEFT JOIN payment_rollup p ON o.order_id = p.order_id
LEFT JOIN review_rollup r ON o.order_id = r.order_id
