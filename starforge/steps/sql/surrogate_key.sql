SELECT row_number() OVER (ORDER BY row_no) AS sk, * FROM raw_order_items
