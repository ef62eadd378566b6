SELECT row_no, season FROM truncate_day LEFT JOIN dim_date USING (date)
