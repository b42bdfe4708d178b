SELECT order_id,
       count(order_item_id) AS total_items,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS total_freight,
       CAST(sum(CAST(total_with_freight AS DECIMAL(18,2))) AS DOUBLE) AS total_order_value,
       max(CAST(is_high_value_item AS INTEGER)) AS has_high_value_item
FROM silver_order_items
GROUP BY order_id
