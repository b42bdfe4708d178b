SELECT p.product_id,
       coalesce(upper(trim(t.product_category_name_english, ' ')),
                upper(trim(p.product_category_name, ' ')), 'UNKNOWN') AS product_category_name,
       p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm,
       p.product_width_cm,
       CAST(round(CAST(p.product_length_cm AS DECIMAL(20,6)) * CAST(p.product_height_cm AS DECIMAL(20,6))
                  * CAST(p.product_width_cm AS DECIMAL(20,6)), 2) AS DOUBLE) AS product_volume_cm3
FROM products p
LEFT JOIN category_translation t
  ON lower(trim(p.product_category_name, ' ')) = lower(trim(t.product_category_name, ' '))
