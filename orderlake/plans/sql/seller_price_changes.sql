WITH lines AS (
  SELECT DISTINCT i.order_id, i.order_item_id, i.seller_id, i.product_id, i.price,
         date_trunc('month', o.at) AS month
  FROM order_items i
  JOIN (SELECT order_id, min(order_purchase_timestamp) AS at FROM shop_orders GROUP BY order_id) o
    ON i.order_id = o.order_id
  WHERE o.at IS NOT NULL AND i.product_id IS NOT NULL AND i.price > 0),
prices AS (
  SELECT seller_id, product_id, month, price
  FROM (SELECT *, row_number() OVER (PARTITION BY seller_id, product_id, month ORDER BY price) AS place,
               count(*) OVER (PARTITION BY seller_id, product_id, month) AS n FROM lines)
  WHERE place = (n + 1) // 2)
SELECT b.seller_id, b.product_id, CAST(b.month AS TIMESTAMP) AS month, a.price AS previous_price, b.price,
       100 * (b.price - a.price) / a.price AS change_pct
FROM prices a
JOIN prices b ON a.seller_id = b.seller_id AND a.product_id = b.product_id
  AND b.month = a.month + INTERVAL 1 MONTH AND a.price <> b.price
