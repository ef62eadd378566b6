SELECT row_no, (order_status IS NOT DISTINCT FROM 'delivered')::TINYINT AS is_delivered FROM raw_orders
