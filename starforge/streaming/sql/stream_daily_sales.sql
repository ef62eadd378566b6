WITH sold AS (
    SELECT date, round_even(price * 100, 0) / 100 AS price_brl,
           round_even((price_brl * rate) * 100, 0) / 100 AS price_pln
    FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM raw_order_items)
    JOIN first_orders USING (order_id)
    JOIN dim_fx ON date = order_purchase_timestamp::DATE
)
SELECT date, count(*) AS items, sum(coalesce(price_brl, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_brl,
       sum(coalesce(price_pln, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_pln
FROM sold
GROUP BY date
