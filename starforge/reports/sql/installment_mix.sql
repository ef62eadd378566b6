SELECT *, total_pln / nullif(sum(total_pln) OVER (PARTITION BY year, state), 0)::DOUBLE AS value_share
FROM (SELECT year, state, payment_type, count(*) AS payments, count(*) FILTER (installments > 1) AS in_installments,
             avg(installments) FILTER (installments BETWEEN 1 AND 127) AS mean_installments,
             sum(coalesce(value_pln, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS total_pln
      FROM fact_payment JOIN dim_customer USING (customer_sk) JOIN dim_date USING (time_sk)
      GROUP BY ALL)
