SELECT order_id, coalesce(items, 0) AS items, coalesce(payments, 0) AS payments, coalesce(reviews, 0) AS reviews,
       coalesce(sellers, 0) AS sellers, price_brl, freight_brl, paid_brl, delay_days, mean_score
FROM (SELECT order_id, count(*) AS items, count(DISTINCT seller_sk) AS sellers,
             sum(price_brl::DECIMAL(20, 2))::DECIMAL(20, 2) AS price_brl,
             sum(freight_value::DECIMAL(20, 2))::DECIMAL(20, 2) AS freight_brl, max(delay_days) AS delay_days
      FROM fact_order_item GROUP BY order_id)
FULL JOIN (SELECT order_id, count(*) AS payments, sum(value_brl::DECIMAL(20, 2))::DECIMAL(20, 2) AS paid_brl
           FROM fact_payment GROUP BY order_id) USING (order_id)
FULL JOIN (SELECT order_id, count(*) AS reviews, avg(score) AS mean_score FROM fact_review GROUP BY order_id)
     USING (order_id)
