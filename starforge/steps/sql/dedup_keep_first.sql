SELECT order_id, order_item_id, * EXCLUDE (order_id, order_item_id)
FROM raw_order_items
QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id, order_item_id)
