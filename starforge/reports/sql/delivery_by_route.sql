SELECT s.state AS seller_state, c.state AS customer_state, count(*) AS items, sum(is_delivered)::BIGINT AS delivered,
       count(delay_days) AS timed, sum(is_late)::BIGINT AS late, late / nullif(timed, 0) AS late_share,
       avg(delay_days) AS mean_delay,
       list(delay_days ORDER BY delay_days NULLS LAST)[(9 * timed + 9) // 10] AS p90_delay
FROM fact_order_item JOIN dim_seller s USING (seller_sk) JOIN dim_customer c USING (customer_sk)
GROUP BY s.state, c.state
