SELECT * RENAME (payment_installments AS installments, payment_value AS value_brl) FROM raw_payments
