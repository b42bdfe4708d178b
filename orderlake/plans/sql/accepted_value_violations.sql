SELECT 'fact_orders' AS table_name, 'order_status' AS column_name, order_status AS value,
       count(*) AS occurrences
FROM fact_orders
WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced',
                           'processing', 'created', 'approved')
GROUP BY order_status
UNION ALL
SELECT 'fact_orders', 'review_score', CAST(review_score AS VARCHAR), count(*)
FROM fact_orders WHERE review_score NOT IN (1, 2, 3, 4, 5)
GROUP BY review_score
