SELECT row_no, fx_sk, rate FROM truncate_day JOIN dim_fx USING (date)
