SELECT row_no, quarter_label FROM truncate_day LEFT JOIN dim_date USING (date)
