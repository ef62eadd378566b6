SELECT row_no, round_even(price * 100, 0) / 100 AS price, round_even(freight_value * 100, 0) / 100 AS freight_value
FROM raw_order_items
