SELECT * FROM raw_customers WHERE customer_id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY customer_id)
