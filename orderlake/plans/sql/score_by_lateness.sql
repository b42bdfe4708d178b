SELECT is_late, count(*) AS orders, count(review_score) AS reviewed,
       CASE WHEN count(review_score) > 0 THEN
         CAST((2 * CAST(sum(review_score) AS HUGEINT) * 100 + count(review_score))
              // (2 * count(review_score)) AS DOUBLE) / 100 END AS avg_review_score,
       CASE WHEN count(review_score) > 0 THEN
         CAST((2 * CAST(count_if(review_score <= 2) AS HUGEINT) * 10000 + count(review_score))
              // (2 * count(review_score)) AS DOUBLE) / 100 END AS low_score_pct
FROM fact_orders WHERE order_status = 'delivered'
GROUP BY is_late
