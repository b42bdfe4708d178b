SELECT order_id, customer_id, customer_unique_id, order_purchase_timestamp, order_approved_at,
       order_delivered_customer_date, order_estimated_delivery_date, order_status,
       delivery_time_days, approval_time_hours, is_late,
       coalesce(total_items, 0) AS total_items,
       coalesce(total_revenue, 0.0) AS total_revenue,
       coalesce(total_freight, 0.0) AS total_freight,
       coalesce(total_order_value, 0.0) AS total_order_value,
       coalesce(has_high_value_item, 0) AS has_high_value_item,
       payment_type_clean, is_installment, total_payment_value, payment_installments,
       review_score, sentiment, review_response_time_hours
FROM obt_orders
