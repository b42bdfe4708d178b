SELECT review_id, order_id, review_score,
       CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score = 3 THEN 'neutral'
            ELSE 'negative' END AS sentiment,
       review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp,
       CAST(date_diff('hour', date_trunc('hour', review_creation_date),
                      date_trunc('hour', review_answer_timestamp)) AS BIGINT)
           AS review_response_time_hours
FROM order_reviews
