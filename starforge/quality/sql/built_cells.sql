-- Every cell of the ten tables as built, with the rule it breaks.
SELECT table_name, key_name, sk, column_name, json_extract_string(cells, '$.' || column_name) AS cell,
       CASE WHEN cell IS NULL AND required THEN 'null'
            WHEN length(cell) > max_length
              OR try_cast(cell AS DOUBLE) NOT BETWEEN bounds[1] AND bounds[2]
              OR abs(try_cast(cell AS DOUBLE)) >= too_large THEN 'domain' END AS reason
FROM built_rows JOIN warehouse_columns USING (table_name)
