-- Every combination of a payment with its order rows and customer rows, numbered in order.
SELECT row_number() OVER (ORDER BY p.row_no, o.row_no, customer_sk) AS match_no, p.row_no,
       order_id, customer_sk, time_sk, fx_sk, payment_type,
       round_even(payment_value * 100, 0) / 100 AS value_brl,
       round_even((value_brl * rate) * 100, 0) / 100 AS value_pln, payment_installments AS installments
FROM raw_payments p
JOIN raw_orders o USING (order_id)
JOIN dim_customer USING (customer_id)
JOIN dim_date d ON d.date = order_purchase_timestamp::DATE
JOIN dim_fx x ON x.date = d.date
