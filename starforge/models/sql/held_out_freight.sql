SELECT i.row_no, freight_value
FROM raw_order_items i JOIN first_orders USING (order_id)
WHERE freight_value > 0 AND order_purchase_timestamp >= '2018-05-01'
