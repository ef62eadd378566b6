SELECT f.table_name AS fact, d.table_name AS dimension, f.column_name,
       count(sk) AS violations, count(DISTINCT cell) AS missing_keys
FROM warehouse_columns f
JOIN warehouse_columns d ON d.column_name = f.column_name AND d.column_name = d.key_name
LEFT JOIN orphan_cells o ON o.table_name = f.table_name AND o.column_name = f.column_name
WHERE f.table_name != d.table_name
GROUP BY ALL
