SELECT row_no, day::INT AS day, month::INT AS month, quarter::INT AS quarter, year::INT AS year
FROM truncate_day LEFT JOIN dim_date USING (date)
