SELECT row_no,
       last_value(order_delivered_customer_date IGNORE NULLS) OVER (ORDER BY row_no DESC)
           AS order_delivered_customer_date
FROM raw_orders
