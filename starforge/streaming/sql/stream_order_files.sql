SELECT order_id, order_status, order_delivered_customer_date, exported_at, file_no,
       count(*) OVER (PARTITION BY order_id) AS records
FROM read_order_files
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, file_no DESC, record_no DESC) = 1
