SELECT DISTINCT order_status FROM raw_orders WHERE order_status IS NOT NULL
