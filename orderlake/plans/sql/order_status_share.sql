SELECT order_status, total,
       CAST((2 * CAST(total AS HUGEINT) * 10000 + sum(total) OVER ())
            // (2 * sum(total) OVER ()) AS DOUBLE) / 100 AS share_pct
FROM (SELECT order_status, count(*) AS total FROM fact_orders GROUP BY order_status)
