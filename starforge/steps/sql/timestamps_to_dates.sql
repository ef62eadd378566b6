SELECT row_no, order_id, customer_id, order_status, COLUMNS('_(timestamp|date)$')::DATE FROM raw_orders
