SELECT date, nullif(count(row_no), 0) AS order_rows FROM date_spine LEFT JOIN truncate_day USING (date) GROUP BY date
