SELECT table_name, count(sk) AS built_rows, count(reason) AS rejected_rows,
       count(sk) FILTER (reason IS NULL) AS loaded_rows,
       coalesce(sum(sk) FILTER (reason IS NULL), 0)::DECIMAL(38, 0) AS key_sum,
       CASE WHEN table_name IN ('fact_order_item', 'fact_payment') THEN coalesce(
           sum(try_cast(coalesce(cells ->> 'price_pln', cells ->> 'value_pln') AS DECIMAL(20, 2)))
               FILTER (reason IS NULL), 0)
       END::DECIMAL(20, 2) AS amount_pln
FROM (SELECT DISTINCT table_name FROM warehouse_columns)
LEFT JOIN built_rows USING (table_name)
LEFT JOIN quarantine_rows USING (table_name, sk)
GROUP BY table_name
