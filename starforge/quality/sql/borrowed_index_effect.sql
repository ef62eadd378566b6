WITH gaps AS (
    SELECT time_sk, date_trunc('month', date)::DATE AS month,
           coalesce((SELECT arg_max(cpi, c.month) FROM cpi_index c WHERE c.month < date),
                    (SELECT arg_min(cpi, c.month) FROM cpi_index c)) AS nearest
    FROM dim_date
    WHERE date_trunc('month', date) NOT IN (SELECT c.month FROM cpi_index c WHERE cpi IS NOT NULL)
), compared AS (
    SELECT month, price_brl_real,
           round_even((price_brl * ((SELECT max(base) FROM cpi_index) / nearest)) * 100, 0) / 100 AS by_month
    FROM fact_order_item JOIN gaps USING (time_sk)
)
SELECT month, count(*) AS items, count(*) FILTER (price_brl_real != by_month) AS differing_items,
       sum(coalesce(price_brl_real, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS real_by_row_order,
       sum(coalesce(by_month, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS real_by_month,
       (real_by_row_order - real_by_month)::DECIMAL(20, 2) AS difference
FROM compared
GROUP BY month
