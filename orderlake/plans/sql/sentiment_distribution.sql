SELECT sentiment, count(*) AS total FROM fact_orders WHERE sentiment IS NOT NULL
GROUP BY sentiment
