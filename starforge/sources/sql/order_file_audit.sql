SELECT file_no, count(record_no) AS records, count(record_no) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'bad_header') AS bad_header,
       count(*) FILTER (reason = 'bad_field_count') AS bad_field_count,
       count(*) FILTER (reason = 'no_order_id') AS no_order_id,
       count(*) FILTER (reason = 'bad_time') AS bad_time, resent_of
FROM (SELECT file_no, nullif(min(file_no) OVER (PARTITION BY content), file_no) AS resent_of FROM order_files)
LEFT JOIN order_file_records USING (file_no)
GROUP BY file_no, resent_of
