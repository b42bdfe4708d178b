SELECT customer_unique_id, customer_city, customer_state
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY customer_unique_id
      ORDER BY order_purchase_timestamp IS NULL DESC, order_purchase_timestamp DESC,
               order_id COLLATE "C" DESC, customer_city COLLATE "C" DESC NULLS LAST,
               customer_state COLLATE "C" DESC NULLS LAST) AS rn
  FROM obt_orders WHERE customer_unique_id IS NOT NULL)
WHERE rn = 1
