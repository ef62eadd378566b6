SELECT row_no, if(is_delivered = 1, days, NULL) AS delay_days
FROM floor_day_difference JOIN flag_delivered USING (row_no)
