SELECT table_name, sk, column_name,
       CASE WHEN data_type IN ('string', 'date') THEN cell END AS text_value,
       CASE WHEN data_type NOT IN ('string', 'date') THEN cell::DOUBLE END AS number_value
FROM built_cells JOIN warehouse_columns USING (table_name, key_name, column_name)
WHERE table_name NOT IN ('dim_product', 'dim_location') AND column_name != key_name
  AND sk <= if(table_name = 'dim_order_status', 10, 5)
