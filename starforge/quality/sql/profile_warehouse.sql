SELECT table_name, column_name, data_type, count(sk) AS row_count, count(cell) AS non_null
FROM warehouse_columns
LEFT JOIN (SELECT * FROM built_cells ANTI JOIN quarantine_rows USING (table_name, sk)) USING (table_name, column_name)
GROUP BY ALL
