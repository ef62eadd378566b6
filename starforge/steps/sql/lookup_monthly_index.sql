SELECT row_no, cpi FROM truncate_month LEFT JOIN cpi_index USING (month)
