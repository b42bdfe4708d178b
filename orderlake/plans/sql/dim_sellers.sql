SELECT seller_id, seller_city, seller_state FROM silver_sellers WHERE seller_id IS NOT NULL
