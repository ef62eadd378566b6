SELECT table_name, column_name, count(*) FILTER (reason = 'domain') AS violations
FROM warehouse_columns LEFT JOIN built_cells USING (table_name, column_name)
WHERE coalesce(max_length, bounds[1], too_large) IS NOT NULL
GROUP BY ALL
