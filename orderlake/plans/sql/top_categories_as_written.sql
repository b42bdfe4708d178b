SELECT p.product_category_name,
       CAST(round(sum(CAST(f.total_revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue
FROM fact_orders f JOIN dim_products p ON f.order_id = f.order_id
WHERE f.order_status = 'delivered'
GROUP BY 1
ORDER BY revenue DESC NULLS FIRST, 1
LIMIT 10
