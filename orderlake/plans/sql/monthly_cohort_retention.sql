WITH active AS (
  SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS month
  FROM shop_orders JOIN customers USING (customer_id)
  WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL),
cohorts AS (SELECT customer_unique_id, min(month) AS cohort_month FROM active GROUP BY customer_unique_id)
SELECT CAST(cohort_month AS TIMESTAMP) AS cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset,
       (SELECT count(*) FROM cohorts s WHERE s.cohort_month = c.cohort_month) AS cohort_size,
       count(*) AS active_people
FROM active JOIN cohorts c USING (customer_unique_id)
GROUP BY c.cohort_month, month
