SELECT * REPLACE (value_brl::DECIMAL(12, 2) AS value_brl, value_pln::DECIMAL(12, 2) AS value_pln,
                  installments::TINYINT AS installments)
FROM fact_payment ANTI JOIN quarantine_rows ON table_name = 'fact_payment' AND sk = payment_sk
