SELECT payment_type_clean, count(*) AS total,
       CAST(round(sum(CAST(total_payment_value AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_value
FROM fact_orders WHERE payment_type_clean IS NOT NULL
GROUP BY payment_type_clean
