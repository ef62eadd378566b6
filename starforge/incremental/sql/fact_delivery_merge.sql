WITH latest AS (
    SELECT order_id, order_status,
           CASE WHEN order_status = 'delivered' THEN floor(
               (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400e6)::INT
           END AS reported_delay
    FROM read_order_files WHERE order_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, file_no DESC, record_no DESC) = 1
), merged AS (
    SELECT *, coalesce(order_status, status) AS new_status,
           if(order_status IS NULL, delay_days, reported_delay) AS new_delay
    FROM fact_order_item JOIN dim_order_status USING (status_sk) LEFT JOIN latest USING (order_id)
)
SELECT order_item_sk, order_id, new_status AS status, new_delay AS delay_days,
       coalesce(new_delay > 0, false)::TINYINT AS is_late, (new_status = 'delivered')::TINYINT AS is_delivered,
       new_status != merged.status OR new_delay IS DISTINCT FROM merged.delay_days AS changed
FROM merged
