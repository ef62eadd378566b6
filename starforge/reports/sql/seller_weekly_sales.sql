WITH sold AS (
    SELECT seller_id, date_trunc('week', date)::DATE AS week, order_id, price_pln
    FROM fact_order_item JOIN dim_seller USING (seller_sk) JOIN dim_date USING (time_sk)
), weeks AS (
    SELECT seller_id, week, count(order_id) AS items,
           sum(coalesce(price_pln, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_pln
    FROM (SELECT seller_id, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
          FROM sold GROUP BY seller_id)
    LEFT JOIN sold USING (seller_id, week)
    GROUP BY ALL
)
SELECT *, (sum(revenue_pln) OVER (history ROWS 3 PRECEDING))::DECIMAL(20, 2) AS four_week_pln,
       (sum(revenue_pln) OVER history)::DECIMAL(20, 2) AS running_pln
FROM weeks
WINDOW history AS (PARTITION BY seller_id ORDER BY week)
