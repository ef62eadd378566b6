WITH records AS (
    SELECT 'raw_customers' AS table_name, to_json(t) AS cells FROM (SELECT * EXCLUDE (row_no) FROM raw_customers) t
    UNION ALL SELECT 'raw_sellers', to_json(t) FROM (SELECT * EXCLUDE (row_no) FROM raw_sellers) t
    UNION ALL SELECT 'raw_geolocation', to_json(t) FROM (SELECT * EXCLUDE (row_no) FROM raw_geolocation) t
    UNION ALL SELECT 'raw_products', to_json(t) FROM (SELECT * EXCLUDE (row_no) FROM raw_products) t
    UNION ALL SELECT 'raw_orders', to_json(t) FROM (SELECT * EXCLUDE (row_no) FROM raw_orders) t
    UNION ALL SELECT 'raw_order_items', to_json(t) FROM (SELECT * EXCLUDE (row_no) FROM raw_order_items) t
    UNION ALL SELECT 'raw_payments', to_json(t) FROM (SELECT * EXCLUDE (row_no) FROM raw_payments) t
    UNION ALL SELECT 'raw_reviews', to_json(t) FROM (SELECT * EXCLUDE (row_no) FROM raw_reviews) t
), named AS (
    SELECT table_name, column_name, data_type, cells, json_extract_string(cells, '$.' || column_name) AS cell
    FROM information_schema.columns LEFT JOIN records USING (table_name)
    WHERE starts_with(table_name, 'raw_') AND column_name != 'row_no'
)
SELECT table_name, column_name, count(cells) AS row_count, count(cell) AS non_null,
       count(DISTINCT cell) AS distinct_values, (max(length(cell)) FILTER (data_type = 'VARCHAR'))::INT AS max_length,
       count(cells) - count(DISTINCT cells::VARCHAR) AS repeated_rows
FROM named
GROUP BY ALL
