WITH converted AS (
    SELECT *, round_even((value_brl * (SELECT arg_max(rate, date) FROM dim_fx)) * 100, 0) / 100 AS at_last_rate
    FROM fact_payment JOIN dim_customer USING (customer_sk) JOIN dim_fx USING (fx_sk)
)
SELECT date_trunc('month', date)::DATE AS month, state,
       sum(coalesce(value_brl, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS total_brl,
       sum(coalesce(value_pln, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS total_pln,
       sum(coalesce(at_last_rate, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS constant_pln,
       (total_pln - constant_pln)::DECIMAL(20, 2) AS rate_effect_pln
FROM converted
GROUP BY 1, 2
