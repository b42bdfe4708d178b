WITH ordered AS (
  SELECT *, order_status IS NOT NULL AND order_status IN ('delivered', 'shipped', 'canceled',
            'unavailable', 'invoiced', 'processing', 'created', 'approved') AS good
  FROM (SELECT DISTINCT * FROM shop_orders)),
names AS (SELECT DISTINCT * FROM category_translation WHERE product_category_name IS NOT NULL),
found AS (
  SELECT 'shop_orders' AS table_name, 'bad_status' AS reason, count(*) AS row_count FROM ordered WHERE NOT good
  UNION ALL SELECT 'shop_orders', 'superseded', count(*) - count(DISTINCT order_id) FROM ordered WHERE good
  UNION ALL SELECT 'order_items', 'negative_price', count(*) FROM (SELECT DISTINCT * FROM order_items) WHERE price < 0
  UNION ALL SELECT 'category_translation', 'ambiguous_name',
                   count(*) - count(DISTINCT lower(trim(product_category_name, ' '))) FROM names
  UNION ALL SELECT 'shop_orders', 'repeated_row', count(*) - (SELECT count(*) FROM ordered) FROM shop_orders
  UNION ALL SELECT 'customers', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) FROM customers
  UNION ALL SELECT 'order_items', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) FROM order_items
  UNION ALL SELECT 'products', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) FROM products
  UNION ALL SELECT 'sellers', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) FROM sellers
  UNION ALL SELECT 'payments', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) FROM payments
  UNION ALL SELECT 'order_reviews', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) FROM order_reviews
  UNION ALL SELECT 'category_translation', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) FROM category_translation)
SELECT * FROM found WHERE row_count > 0
