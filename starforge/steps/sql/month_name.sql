SELECT row_no, month_name FROM truncate_day LEFT JOIN dim_date USING (date)
