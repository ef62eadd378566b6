SELECT table_name, column_name, count(sk) AS row_count, count(*) FILTER (reason = 'null') AS violations
FROM warehouse_columns LEFT JOIN built_cells USING (table_name, column_name)
WHERE required
GROUP BY ALL
