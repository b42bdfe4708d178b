WITH RECURSIVE spellings AS (
  SELECT state, spelling, count(*) AS rows,
         trim(regexp_replace(strip_accents(spelling), '\s+', ' ', 'g')) AS form
  FROM (SELECT customer_state AS state, customer_city AS spelling FROM (SELECT DISTINCT * FROM silver_customers)
        UNION ALL
        SELECT seller_state, seller_city FROM (SELECT DISTINCT * FROM silver_sellers))
  WHERE spelling IS NOT NULL
  GROUP BY state, spelling),
reached AS (
  SELECT state, spelling, spelling AS other FROM spellings
  UNION
  SELECT r.state, r.spelling, b.spelling
  FROM reached r
  JOIN spellings a ON a.state IS NOT DISTINCT FROM r.state AND a.spelling = r.other
  JOIN spellings b ON b.state IS NOT DISTINCT FROM r.state AND levenshtein(a.form, b.form) <= 1)
SELECT r.state, r.spelling, any_value(s.rows) AS rows,
       first(o.spelling ORDER BY o.rows DESC, o.spelling COLLATE "C") AS standard_spelling
FROM reached r
JOIN spellings s ON s.state IS NOT DISTINCT FROM r.state AND s.spelling = r.spelling
JOIN spellings o ON o.state IS NOT DISTINCT FROM r.state AND o.spelling = r.other
GROUP BY r.state, r.spelling
