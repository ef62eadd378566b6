SELECT (date - quote_date)::INT AS age_days, count(DISTINCT date) AS days, count(*) AS payments,
       sum(coalesce(value_pln, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS total_pln
FROM fact_payment JOIN dim_fx USING (fx_sk) JOIN daily_rates USING (date)
GROUP BY ALL
