WITH buyers AS (
    SELECT customer_id, (max(max(date)) OVER () - max(date))::INT AS recency_days, count(DISTINCT order_id) AS orders,
           sum(coalesce(price_brl_real, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS spend_real
    FROM fact_order_item JOIN dim_customer USING (customer_sk) JOIN dim_date USING (time_sk)
    GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_real) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
