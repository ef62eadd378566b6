SELECT * FROM raw_orders WHERE order_id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id)
