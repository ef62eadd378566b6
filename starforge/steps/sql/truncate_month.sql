SELECT row_no, date_trunc('month', order_purchase_timestamp)::DATE AS month FROM raw_orders
