SELECT row_no,
       floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400e6)::INT AS days
FROM raw_orders
