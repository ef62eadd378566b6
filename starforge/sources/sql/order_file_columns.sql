SELECT file_no, text AS column_name, width AS header_width, min(place) AS place
FROM order_file_fields
WHERE record_no = 0
GROUP BY ALL
