SELECT fact, sk, date, x.rate AS old_rate, revised_rate AS new_rate, old_pln,
       round_even((brl * revised_rate) * 100, 0) / 100 AS new_pln
FROM (SELECT 'fact_order_item' AS fact, order_item_sk AS sk, fx_sk, price_brl AS brl, price_pln AS old_pln
      FROM fact_order_item
      UNION ALL
      SELECT 'fact_payment', payment_sk, fx_sk, value_brl, value_pln FROM fact_payment)
JOIN dim_fx x USING (fx_sk)
JOIN daily_rates USING (date)
WHERE revised_rate != x.rate
