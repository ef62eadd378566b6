SELECT i.row_no, round_even((round_even(price * 100, 0) / 100 * (base / cpi)) * 100, 0) / 100 AS price_brl_real
FROM raw_order_items i
LEFT JOIN first_orders USING (order_id)
LEFT JOIN cpi_index ON month = date_trunc('month', order_purchase_timestamp)
