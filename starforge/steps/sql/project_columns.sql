SELECT row_no, order_id, customer_id, order_purchase_timestamp FROM raw_orders
