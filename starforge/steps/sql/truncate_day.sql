SELECT row_no, order_purchase_timestamp::DATE AS date FROM raw_orders
