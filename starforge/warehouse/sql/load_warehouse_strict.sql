SELECT table_name, built_rows, rejected_rows AS violating_rows, sum(rejected_rows) OVER () = 0 AS replaced,
       loaded_rows, key_sum
FROM load_warehouse
