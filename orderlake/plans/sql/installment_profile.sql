SELECT payment_installments, count(*) AS payments,
       CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
       CAST(sign(sum(CAST(round(payment_value * 100) AS HUGEINT)))
            * ((2 * abs(sum(CAST(round(payment_value * 100) AS HUGEINT))) * 100 + 100 * count(*))
               // (2 * 100 * count(*))) AS DOUBLE) / 100 AS avg_value
FROM silver_payments WHERE payment_type_clean = 'Credit Card'
GROUP BY payment_installments
