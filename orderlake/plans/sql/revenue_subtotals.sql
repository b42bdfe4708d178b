WITH sold AS (
  SELECT i.order_id, i.price, date_trunc('month', o.order_purchase_timestamp) AS month,
         c.customer_state, p.product_category_name
  FROM silver_order_items i
  JOIN (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
             order_delivered_customer_date DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST,
             order_status COLLATE "C" DESC NULLS LAST, customer_id DESC NULLS LAST) AS version
      FROM silver_orders) o
    ON i.order_id = o.order_id AND o.version = 1 AND o.order_status = 'delivered'
  LEFT JOIN (SELECT customer_id, min(customer_state COLLATE "C") AS customer_state
           FROM silver_customers GROUP BY customer_id) c ON o.customer_id = c.customer_id
  LEFT JOIN (SELECT product_id, min(product_category_name COLLATE "C") AS product_category_name
             FROM dim_products GROUP BY product_id) p ON i.product_id = p.product_id)
SELECT True AS by_month, True AS by_state, True AS by_category,
       month AS month, customer_state AS customer_state, product_category_name AS product_category_name,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue
FROM sold GROUP BY month, customer_state, product_category_name
UNION ALL
SELECT True AS by_month, True AS by_state, False AS by_category,
       month AS month, customer_state AS customer_state, NULL AS product_category_name,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue
FROM sold GROUP BY month, customer_state
UNION ALL
SELECT True AS by_month, False AS by_state, True AS by_category,
       month AS month, NULL AS customer_state, product_category_name AS product_category_name,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue
FROM sold GROUP BY month, product_category_name
UNION ALL
SELECT True AS by_month, False AS by_state, False AS by_category,
       month AS month, NULL AS customer_state, NULL AS product_category_name,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue
FROM sold GROUP BY month
UNION ALL
SELECT False AS by_month, True AS by_state, True AS by_category,
       NULL AS month, customer_state AS customer_state, product_category_name AS product_category_name,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue
FROM sold GROUP BY customer_state, product_category_name
UNION ALL
SELECT False AS by_month, True AS by_state, False AS by_category,
       NULL AS month, customer_state AS customer_state, NULL AS product_category_name,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue
FROM sold GROUP BY customer_state
UNION ALL
SELECT False AS by_month, False AS by_state, True AS by_category,
       NULL AS month, NULL AS customer_state, product_category_name AS product_category_name,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue
FROM sold GROUP BY product_category_name
UNION ALL
SELECT False AS by_month, False AS by_state, False AS by_category,
       NULL AS month, NULL AS customer_state, NULL AS product_category_name,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue
FROM sold HAVING count(*) > 0
