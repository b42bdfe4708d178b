WITH orders_of AS (
  SELECT i.seller_id, o.order_id, date_trunc('week', o.order_purchase_timestamp) AS week, o.is_late
  FROM (SELECT DISTINCT seller_id, order_id FROM order_items) i
  JOIN (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
               order_delivered_customer_date DESC NULLS LAST,
               order_delivered_carrier_date DESC NULLS LAST, order_approved_at DESC NULLS LAST,
               order_purchase_timestamp DESC NULLS LAST,
               order_estimated_delivery_date DESC NULLS LAST,
               order_status COLLATE "C" DESC NULLS LAST, customer_id DESC NULLS LAST) AS version
        FROM silver_orders) o
    ON i.order_id = o.order_id AND o.version = 1 AND o.order_status = 'delivered'
   AND o.order_purchase_timestamp IS NOT NULL),
totals AS (
  SELECT seller_id, count(*) AS n, count(*) FILTER (is_late) AS l FROM orders_of GROUP BY seller_id),
splits AS (
  SELECT w.seller_id, w.week, t.n AS all_n, t.l AS all_l, count(*) AS n, count(*) FILTER (o.is_late) AS l
  FROM (SELECT DISTINCT seller_id, week FROM orders_of) w
  JOIN totals t ON t.seller_id = w.seller_id
  JOIN orders_of o ON o.seller_id = w.seller_id AND o.week < w.week
  WHERE t.l > 0 AND t.l < t.n
  GROUP BY w.seller_id, w.week, t.n, t.l)
SELECT seller_id, week AS shift_week, 100 * l / n AS late_pct_before,
       100 * (all_l - l) / (all_n - n) AS late_pct_after,
       abs(all_l * n - all_n * l) / sqrt(CAST(all_n AS DOUBLE) * all_l * (all_n - all_l)) AS strength,
       abs(all_l * n - all_n * l) / sqrt(CAST(all_n AS DOUBLE) * all_l * (all_n - all_l)) > 1.358 AS shifted
FROM splits
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY abs(all_l * n - all_n * l) DESC, week) = 1
