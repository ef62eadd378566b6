SELECT DISTINCT customer_id, product_id, order_purchase_timestamp < '2018-05-01' AS training
FROM raw_order_items JOIN first_orders USING (order_id)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND training IS NOT NULL
