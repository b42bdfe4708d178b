SELECT order_id,
       max(review_score) AS review_score,
       max(sentiment) AS sentiment,
       avg(review_response_time_hours) AS review_response_time_hours
FROM silver_order_reviews
GROUP BY order_id
