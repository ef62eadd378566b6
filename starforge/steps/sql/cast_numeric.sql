SELECT row_no, payment_installments, try_cast(payment_installments AS TINYINT) AS installments FROM raw_payments
