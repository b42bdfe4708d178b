SELECT 'order_items.order_id' AS child, 'shop_orders.order_id' AS parent,
       count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_values
FROM order_items WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items.product_id', 'products.product_id', count(*), count(DISTINCT product_id)
FROM order_items WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'order_items.seller_id', 'sellers.seller_id', count(*), count(DISTINCT seller_id)
FROM order_items WHERE seller_id IS NOT NULL
  AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
UNION ALL
SELECT 'payments.order_id', 'shop_orders.order_id', count(*), count(DISTINCT order_id)
FROM payments WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_reviews.order_id', 'shop_orders.order_id', count(*), count(DISTINCT order_id)
FROM order_reviews WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shop_orders.customer_id', 'customers.customer_id', count(*), count(DISTINCT customer_id)
FROM shop_orders WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'customers.customer_id', 'shop_orders.customer_id', count(*), count(DISTINCT customer_id)
FROM customers WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL)
