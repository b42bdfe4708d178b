SELECT order_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
       coalesce(string_agg(DISTINCT order_status, ',' ORDER BY order_status), '') AS statuses
FROM (SELECT *, count(*) AS n FROM shop_orders GROUP BY ALL)
GROUP BY order_id HAVING count(*) >= 2
