SELECT p.row_no, rate, round_even((round_even(payment_value * 100, 0) / 100 * rate) * 100, 0) / 100 AS value_pln
FROM raw_payments p JOIN first_orders USING (order_id) JOIN dim_fx ON date = order_purchase_timestamp::DATE
