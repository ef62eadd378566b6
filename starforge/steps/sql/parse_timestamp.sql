SELECT file_no, record_no, value AS written,
       CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             AND NOT starts_with(value, '0000') THEN try_cast(value AS TIMESTAMP) END AS parsed
FROM order_file_records
LEFT JOIN (SELECT * FROM order_file_fields JOIN order_file_columns USING (file_no, place)
           WHERE column_name = 'order_purchase_timestamp') USING (file_no, record_no)
