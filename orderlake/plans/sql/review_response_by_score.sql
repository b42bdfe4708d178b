SELECT review_score, count(*) AS reviews, count(review_response_time_hours) AS answered,
       CASE WHEN count(review_response_time_hours) > 0 THEN
         CAST(sign(sum(review_response_time_hours))
              * ((2 * abs(CAST(sum(review_response_time_hours) AS HUGEINT)) * 100
                  + count(review_response_time_hours))
                 // (2 * count(review_response_time_hours))) AS DOUBLE) / 100
       END AS avg_response_hours,
       count_if(review_response_time_hours < 0) AS negative_responses
FROM silver_order_reviews
GROUP BY review_score
