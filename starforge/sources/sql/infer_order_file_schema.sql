SELECT column_name, count(DISTINCT c.file_no) AS files, count(value) AS filled,
       count(record_no) - count(value) AS missing, max(length(value))::INT AS max_length,
       CASE WHEN filled > 0 AND bool_and(regexp_full_match(value, '-?\d{1,18}')) THEN 'bigint'
            WHEN filled = 0 OR bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM order_file_columns c
LEFT JOIN order_file_fields f ON f.file_no = c.file_no AND f.place = c.place AND width = header_width AND record_no > 0
GROUP BY column_name
