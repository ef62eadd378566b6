SELECT * EXCLUDE (payment_sk) FROM fact_payment
