SELECT customer_unique_id, count(DISTINCT customer_state) AS states,
       string_agg(DISTINCT customer_state, ',' ORDER BY customer_state) AS state_list
FROM silver_customers WHERE customer_unique_id IS NOT NULL AND customer_state IS NOT NULL
GROUP BY customer_unique_id HAVING count(DISTINCT customer_state) >= 2
