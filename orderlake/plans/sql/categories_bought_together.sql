WITH baskets AS (
  SELECT DISTINCT order_id, category
  FROM silver_order_items
  JOIN (SELECT product_id, min(product_category_name COLLATE "C") AS category
        FROM dim_products GROUP BY product_id) USING (product_id)
  WHERE order_id IS NOT NULL AND category IS NOT NULL),
sizes AS (SELECT category, count(*) AS n FROM baskets GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, any_value(x.n) AS orders_a,
       any_value(y.n) AS orders_b, count(*) AS orders_both,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets)
           / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category
JOIN sizes x ON x.category = a.category JOIN sizes y ON y.category = b.category
GROUP BY a.category, b.category
