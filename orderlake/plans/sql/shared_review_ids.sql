SELECT review_id, count(DISTINCT order_id) AS orders, count(*) AS rows
FROM order_reviews GROUP BY review_id HAVING count(DISTINCT order_id) >= 2
