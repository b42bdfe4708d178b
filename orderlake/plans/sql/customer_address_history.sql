WITH points AS (
  SELECT DISTINCT ON (customer_unique_id, t) customer_unique_id, t, customer_city, customer_state
  FROM (SELECT c.*, o.order_id, o.order_purchase_timestamp AS t
        FROM silver_orders o JOIN silver_customers c USING (customer_id)
        WHERE o.order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL)
  ORDER BY customer_unique_id, t, order_id DESC NULLS LAST, customer_city DESC NULLS LAST,
           customer_state DESC NULLS LAST),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(customer_city) OVER w IS DISTINCT FROM customer_city
            OR lag(customer_state) OVER w IS DISTINCT FROM customer_state AS moved
  FROM points WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t))
SELECT customer_unique_id, t AS valid_from,
       lead(t) OVER (PARTITION BY customer_unique_id ORDER BY t) AS valid_to, customer_city, customer_state
FROM marked WHERE moved
