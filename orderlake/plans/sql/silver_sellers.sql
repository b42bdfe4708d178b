SELECT seller_id, seller_zip_code_prefix,
       upper(trim(seller_city, ' ')) AS seller_city,
       upper(trim(seller_state, ' ')) AS seller_state
FROM sellers
