SELECT table_name, loaded_rows AS row_count, false AS declared FROM load_warehouse
