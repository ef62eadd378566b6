SELECT order_id, (order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 24 HOUR)::TINYINT AS is_late
FROM (SELECT * FROM raw_orders WHERE order_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id))
WHERE order_status = 'delivered' AND is_late IS NOT NULL AND order_purchase_timestamp >= '2018-05-01'
