SELECT count(*) AS people, count_if(n >= 2) AS repeat_people,
       CASE WHEN count(*) > 0 THEN
         CAST((2 * CAST(count_if(n >= 2) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE)
             / 100 END AS repeat_pct
FROM (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
      FROM shop_orders o
      JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers
            WHERE customer_unique_id IS NOT NULL) c ON o.customer_id = c.customer_id
      GROUP BY c.customer_unique_id)
