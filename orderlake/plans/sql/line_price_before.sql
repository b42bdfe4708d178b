WITH lines AS (
  SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, i.price, o.at
  FROM order_items i
  LEFT JOIN (SELECT order_id, min(order_purchase_timestamp) AS at FROM shop_orders GROUP BY order_id) o
    ON i.order_id = o.order_id)
SELECT order_id, order_item_id, product_id, price,
       (SELECT max(b.at) FROM lines b
        WHERE b.product_id = a.product_id AND b.at < a.at AND b.price IS NOT NULL) AS sold_before,
       (SELECT max(c.price) FROM lines c
        WHERE c.product_id = a.product_id
          AND c.at = (SELECT max(b.at) FROM lines b
                      WHERE b.product_id = a.product_id AND b.at < a.at AND b.price IS NOT NULL)) AS price_before
FROM lines a
