SELECT DISTINCT payment_type_clean, is_installment FROM silver_payments
WHERE payment_type_clean IS NOT NULL
