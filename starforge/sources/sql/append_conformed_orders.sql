SELECT order_purchase_timestamp::DATE AS order_purchase_timestamp, order_id, order_status, customer_id,
       order_estimated_delivery_date::DATE AS order_estimated_delivery_date,
       order_delivered_customer_date::DATE AS order_delivered_customer_date
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM read_order_files)
