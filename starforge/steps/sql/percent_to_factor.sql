SELECT row_no, month, factor FROM truncate_month LEFT JOIN cpi_index USING (month)
