SELECT row_number() OVER (ORDER BY order_status NULLS FIRST, row_no) AS position, order_status, row_no FROM raw_orders
