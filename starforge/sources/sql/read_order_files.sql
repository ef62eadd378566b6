SELECT * EXCLUDE (reason) FROM order_file_records WHERE reason IS NULL
