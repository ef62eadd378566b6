WITH uses AS (
    SELECT k.table_name AS dimension, o.cell, o.table_name AS fact, cells,
           count(*) OVER (PARTITION BY o.table_name, o.sk) = 1 AND q.reason = 'orphan' AS only_fault
    FROM orphan_cells o
    JOIN built_rows f ON f.table_name = o.table_name AND f.sk = o.sk
    JOIN quarantine_rows q ON q.table_name = o.table_name AND q.sk = o.sk
    JOIN warehouse_columns k ON k.column_name = o.column_name AND k.key_name = o.column_name
)
SELECT d.table_name AS dimension, d.sk, d.reason, d.column_name,
       count(*) FILTER (fact = 'fact_order_item') AS items,
       count(*) FILTER (fact = 'fact_payment') AS payments,
       count(*) FILTER (fact = 'fact_review') AS reviews,
       sum(coalesce((cells ->> 'price_pln')::DOUBLE, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_pln,
       sum(coalesce((cells ->> 'value_pln')::DOUBLE, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS paid_pln,
       count(*) FILTER (only_fault) AS released_alone
FROM quarantine_rows d
LEFT JOIN uses ON uses.dimension = d.table_name AND cell = d.sk::VARCHAR
WHERE starts_with(d.table_name, 'dim_')
GROUP BY ALL
