SELECT * EXCLUDE (row_no) FROM raw_orders
UNION ALL
SELECT * EXCLUDE (file_no, record_no, exported_at) FROM read_order_files
