SELECT order_status, row_no, status_sk FROM raw_orders JOIN dim_order_status ON status = order_status
