WITH relations(child_table, parent_table, children, parents) AS (
    SELECT 'raw_order_items', 'raw_orders',
        (SELECT list(order_id) FROM raw_order_items), (SELECT list(order_id) FROM raw_orders)
    UNION ALL SELECT 'raw_payments', 'raw_orders',
        (SELECT list(order_id) FROM raw_payments), (SELECT list(order_id) FROM raw_orders)
    UNION ALL SELECT 'raw_reviews', 'raw_orders',
        (SELECT list(order_id) FROM raw_reviews), (SELECT list(order_id) FROM raw_orders)
    UNION ALL SELECT 'raw_orders', 'raw_customers',
        (SELECT list(customer_id) FROM raw_orders), (SELECT list(customer_id) FROM raw_customers)
    UNION ALL SELECT 'raw_order_items', 'raw_products',
        (SELECT list(product_id) FROM raw_order_items), (SELECT list(product_id) FROM raw_products)
    UNION ALL SELECT 'raw_order_items', 'raw_sellers',
        (SELECT list(seller_id) FROM raw_order_items), (SELECT list(seller_id) FROM raw_sellers)
    UNION ALL SELECT 'raw_customers', 'raw_geolocation',
        (SELECT list(zip::VARCHAR) FROM raw_customers), (SELECT list(zip::VARCHAR) FROM raw_geolocation)
    UNION ALL SELECT 'raw_sellers', 'raw_geolocation',
        (SELECT list(zip::VARCHAR) FROM raw_sellers), (SELECT list(zip::VARCHAR) FROM raw_geolocation)
    UNION ALL SELECT 'raw_products', 'category_translation',
        (SELECT list(product_category_name) FROM raw_products),
        (SELECT list(product_category_name) FROM category_translation)
), children AS (
    SELECT child_table, parent_table, unnest(children) AS key FROM relations
), parents AS (
    SELECT child_table, parent_table, unnest(parents) AS key FROM relations
), findings AS (
    SELECT *, 'child' AS kind FROM children
    UNION ALL SELECT *, 'orphan' FROM children ANTI JOIN parents USING (child_table, parent_table, key)
    UNION ALL SELECT *, 'unused' FROM parents ANTI JOIN children USING (child_table, parent_table, key)
)
SELECT child_table, parent_table, count(*) FILTER (kind = 'child') AS child_rows,
       count(*) FILTER (kind = 'child' AND key IS NULL) AS null_rows,
       count(key) FILTER (kind = 'orphan') AS orphan_rows, count(DISTINCT key) FILTER (kind = 'orphan') AS orphan_keys,
       count(DISTINCT key) FILTER (kind = 'unused') AS unused_keys
FROM (SELECT child_table, parent_table FROM relations) LEFT JOIN findings USING (child_table, parent_table)
GROUP BY ALL
