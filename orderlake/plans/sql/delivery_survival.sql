WITH RECURSIVE lasted AS (
  SELECT c.customer_state,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(coalesce(order_delivered_customer_date,
           (SELECT max(order_purchase_timestamp) FROM shop_orders)) AS DATE)) AS days,
         order_delivered_customer_date IS NOT NULL AS arrived
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
             order_delivered_customer_date DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST,
             order_status COLLATE "C" DESC NULLS LAST, customer_id DESC NULLS LAST) AS version
      FROM silver_orders) o
  LEFT JOIN (SELECT customer_id, min(customer_state COLLATE "C") AS customer_state
           FROM silver_customers GROUP BY customer_id) c ON o.customer_id = c.customer_id
  WHERE version = 1 AND order_purchase_timestamp IS NOT NULL
    AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND NOT (order_status IS NOT DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NULL)),
steps AS (
  SELECT a.customer_state, a.days, a.delivered, count(*) AS at_risk,
         row_number() OVER (PARTITION BY a.customer_state ORDER BY a.days) AS step
  FROM (SELECT customer_state, days, count(*) AS delivered FROM lasted
        WHERE arrived AND days >= 0 GROUP BY customer_state, days) a
  JOIN lasted b ON a.customer_state IS NOT DISTINCT FROM b.customer_state AND b.days >= a.days
  GROUP BY a.customer_state, a.days, a.delivered),
shares AS (
  SELECT *, 1 - delivered / at_risk AS open_share FROM steps WHERE step = 1
  UNION ALL
  SELECT s.*, p.open_share * (1 - s.delivered / s.at_risk)
  FROM shares p JOIN steps s ON s.customer_state IS NOT DISTINCT FROM p.customer_state AND s.step = p.step + 1)
SELECT customer_state, days, at_risk, delivered, open_share FROM shares
