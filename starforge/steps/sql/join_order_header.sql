SELECT DISTINCT order_id, p.row_no, customer_id, order_purchase_timestamp
FROM raw_payments p JOIN raw_orders USING (order_id)
