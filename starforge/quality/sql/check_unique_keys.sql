WITH listed AS (
    SELECT DISTINCT table_name, key_name AS key_columns FROM warehouse_columns
    UNION ALL VALUES ('dim_customer', 'customer_id'), ('dim_product', 'product_id'), ('dim_seller', 'seller_id'),
                     ('dim_location', 'zip,city,state')
), keyed AS (
    SELECT table_name, column_name AS key_columns, cell FROM built_cells
    UNION ALL
    SELECT 'dim_location', 'zip,city,state', zip || ',' || length(city) || ',' || city || state FROM dim_location
), counted AS (
    SELECT table_name, key_columns, cell, count(*) AS copies FROM keyed GROUP BY ALL
)
SELECT table_name, key_columns, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
       count(cell) FILTER (copies > 1) AS repeated_keys,
       coalesce(sum(copies - 1) FILTER (cell IS NOT NULL), 0)::BIGINT AS surplus_rows
FROM listed LEFT JOIN counted USING (table_name, key_columns)
GROUP BY ALL
