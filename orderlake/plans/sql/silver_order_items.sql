SELECT *,
       CAST(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)) AS DOUBLE)
           AS total_with_freight,
       coalesce(price > 500, false) AS is_high_value_item,
       CASE WHEN CAST(price AS DECIMAL(18,2)) > 0 THEN
           CAST((2 * CAST(round(freight_value * 100) AS HUGEINT) * 10000
                 + CAST(round(price * 100) AS HUGEINT))
                // (2 * CAST(round(price * 100) AS HUGEINT)) AS DOUBLE) / 100
       ELSE 0.0 END AS freight_pct_of_price
FROM order_items
