SELECT p.category,
       CASE WHEN coalesce(t.n, 0) = 0 THEN 'untranslated' ELSE 'ambiguous' END AS issue,
       p.products, CAST(coalesce(t.n, 0) AS BIGINT) AS lookup_rows
FROM (SELECT lower(trim(product_category_name, ' ')) AS category,
             count(DISTINCT product_id) AS products
      FROM products WHERE product_category_name IS NOT NULL GROUP BY 1) p
LEFT JOIN (SELECT lower(trim(product_category_name, ' ')) AS category, count(*) AS n
           FROM category_translation GROUP BY 1) t ON p.category = t.category
WHERE coalesce(t.n, 0) <> 1
