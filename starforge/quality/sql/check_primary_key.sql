SELECT * FROM check_unique_keys WHERE ends_with(key_columns, '_sk')
