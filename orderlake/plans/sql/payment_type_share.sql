SELECT payment_type_clean, total,
       CAST((2 * CAST(total AS HUGEINT) * 10000 + sum(total) OVER ())
            // (2 * sum(total) OVER ()) AS DOUBLE) / 100 AS share_pct
FROM (SELECT payment_type_clean, count(*) AS total FROM fact_orders
      WHERE payment_type_clean IS NOT NULL GROUP BY payment_type_clean)
