SELECT product_category_name, count(*) AS orders, count(review_score) AS reviewed_orders,
       CASE WHEN count(review_score) > 0 THEN
         CAST((2 * CAST(sum(review_score) AS HUGEINT) * 100 + count(review_score))
              // (2 * count(review_score)) AS DOUBLE) / 100 END AS avg_review_score
FROM (SELECT DISTINCT product_category_name, order_id
      FROM silver_order_items JOIN dim_products USING (product_id) WHERE order_id IS NOT NULL)
LEFT JOIN review_rollup USING (order_id)
GROUP BY product_category_name
