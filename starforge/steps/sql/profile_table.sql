SELECT table_name, column_name, data_type, count(sk) AS row_count, count(cell) AS non_null
FROM warehouse_columns LEFT JOIN built_cells USING (table_name, column_name)
WHERE table_name = 'dim_product'
GROUP BY ALL
