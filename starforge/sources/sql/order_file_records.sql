-- Every record of every order file, typed, with the reason to reject it.
WITH named AS (
    SELECT *, CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    AND NOT starts_with(value, '0000') THEN try_cast(value AS TIMESTAMP) END AS moment,
           column_name IN ('order_purchase_timestamp', 'order_delivered_customer_date',
                           'order_estimated_delivery_date') AS is_time
    FROM order_file_fields LEFT JOIN order_file_columns USING (file_no, place)
), headers AS (
    SELECT file_no, count(*) FILTER (is_time OR column_name IN ('order_id', 'customer_id', 'order_status')) AS known
    FROM named WHERE record_no = 0 GROUP BY file_no
)
SELECT file_no, record_no, exported_at,
       max(value) FILTER (column_name = 'order_id') AS order_id,
       max(value) FILTER (column_name = 'customer_id') AS customer_id,
       max(value) FILTER (column_name = 'order_status') AS order_status,
       max(moment) FILTER (column_name = 'order_purchase_timestamp') AS order_purchase_timestamp,
       max(moment) FILTER (column_name = 'order_delivered_customer_date') AS order_delivered_customer_date,
       max(moment) FILTER (column_name = 'order_estimated_delivery_date') AS order_estimated_delivery_date,
       CASE WHEN known < 6 THEN 'bad_header'
            WHEN max(width) != max(header_width) THEN 'bad_field_count'
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN bool_or(is_time AND value IS NOT NULL AND moment IS NULL) THEN 'bad_time' END AS reason
FROM named JOIN headers USING (file_no)
WHERE record_no > 0
GROUP BY file_no, record_no, exported_at, known
