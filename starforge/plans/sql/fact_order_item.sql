WITH filled AS (
    SELECT *,
           coalesce(last_value(cpi IGNORE NULLS) OVER (ORDER BY match_no),
                    last_value(cpi IGNORE NULLS) OVER (ORDER BY match_no DESC)) AS level,
           CASE WHEN status = 'delivered' THEN floor(delay_us / 86400e6)::INT END AS delay_days
    FROM item_matches
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY match_no) = 1
)
SELECT row_number() OVER (ORDER BY match_no) AS order_item_sk, order_id, order_item_id,
       customer_sk, product_sk, seller_sk, time_sk, geo_sk, fx_sk, status_sk, price_brl,
       round_even((price_brl * rate) * 100, 0) / 100 AS price_pln,
       round_even((price_brl * ((SELECT max(base) FROM cpi_index) / level)) * 100, 0) / 100 AS price_brl_real,
       round_even(freight_value * 100, 0) / 100 AS freight_value, delay_days,
       coalesce(delay_days > 0, false)::TINYINT AS is_late, (status = 'delivered')::TINYINT AS is_delivered
FROM filled
