WITH sold AS (
    SELECT f.*, date_trunc('month', date)::DATE AS month FROM fact_order_item f JOIN dim_date USING (time_sk)
), months AS (
    SELECT month, count(order_id) AS items, count(DISTINCT order_id) AS orders,
           sum(coalesce(price_brl, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_brl,
           sum(coalesce(price_pln, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_pln,
           sum(coalesce(price_brl_real, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_real,
           sum(coalesce(freight_value, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS freight_brl
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM sold)
    LEFT JOIN sold USING (month)
    GROUP BY month
)
SELECT m.*, m.revenue_real / nullif(p.revenue_real, 0)::DOUBLE AS vs_prior_month,
       m.revenue_real / nullif(y.revenue_real, 0)::DOUBLE AS vs_prior_year
FROM months m
LEFT JOIN months p ON p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.month = m.month - INTERVAL 12 MONTH
