SELECT year, quarter, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       sum(coalesce(value_brl, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS total_brl,
       sum(coalesce(value_pln, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS total_pln
FROM fact_payment JOIN dim_date USING (time_sk)
GROUP BY ALL
