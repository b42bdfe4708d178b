SELECT *,
       coalesce(payment_installments > 1, false) AS is_installment,
       CASE payment_type WHEN 'credit_card' THEN 'Credit Card' WHEN 'boleto' THEN 'Boleto'
            WHEN 'voucher' THEN 'Voucher' WHEN 'debit_card' THEN 'Debit Card'
            ELSE 'Other' END AS payment_type_clean
FROM payments
