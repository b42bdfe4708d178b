SELECT seller_state, seller_id, CAST(r AS DOUBLE) AS revenue,
       CAST(rank() OVER (PARTITION BY seller_state ORDER BY r DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT seller_id, sum(CAST(price AS DECIMAL(18,2))) AS r FROM silver_order_items GROUP BY seller_id)
JOIN (SELECT DISTINCT seller_id, seller_state FROM dim_sellers) USING (seller_id)
QUALIFY rank <= 3
