WITH starting AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)
), offered AS (
    SELECT *, (customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
               order_estimated_delivery_date) AS state
    FROM (SELECT * FROM starting UNION ALL BY NAME SELECT * FROM read_order_files)
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
       order_estimated_delivery_date, file_no,
       CASE WHEN started IS NULL THEN 'inserted' WHEN state IS DISTINCT FROM first_state THEN 'updated'
            ELSE 'unchanged' END AS change
FROM offered
LEFT JOIN (SELECT order_id, true AS started, state AS first_state FROM offered WHERE file_no IS NULL) USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST, file_no DESC, record_no DESC) = 1
