SELECT row_number() OVER (ORDER BY date)::INT AS fx_sk, date, rate FROM daily_rates
