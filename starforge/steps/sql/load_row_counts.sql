SELECT table_name, built_rows AS row_count FROM load_warehouse
