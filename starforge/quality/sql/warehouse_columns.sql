-- Every column with its stored type and its rules, which depend on little but the column's name.
WITH named AS (
    SELECT table_name, string_split(names, ' ')[1] AS key_name, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES
        ('dim_customer', 'customer_sk customer_id zip city state'),
        ('dim_product', 'product_sk product_id category category_en weight_g length_cm height_cm width_cm'),
        ('dim_location', 'geo_sk zip latitude longitude city state'),
        ('dim_fx', 'fx_sk date rate'),
        ('dim_date', 'time_sk date day month month_name quarter quarter_label season year'),
        ('dim_seller', 'seller_sk seller_id zip city state'),
        ('dim_order_status', 'status_sk status'),
        ('fact_order_item', 'order_item_sk order_id order_item_id customer_sk product_sk seller_sk time_sk geo_sk '
            || 'fx_sk status_sk price_brl price_pln price_brl_real freight_value delay_days is_late is_delivered'),
        ('fact_payment', 'payment_sk order_id customer_sk time_sk fx_sk payment_type value_brl value_pln installments'),
        ('fact_review', 'review_sk review_id order_id customer_sk time_sk score order_review_count response_hours')
    ) AS tables(table_name, names)
)
SELECT *,
       column_name NOT IN ('category', 'category_en', 'weight_g', 'length_cm', 'height_cm', 'width_cm',
                           'price_brl_real', 'delay_days', 'response_hours') AS required,
       CASE WHEN column_name IN ('customer_id', 'product_id', 'seller_id', 'order_id', 'review_id') THEN 64
            WHEN column_name IN ('zip', 'quarter_label') AND table_name != 'dim_location' THEN 10
            WHEN column_name IN ('city', 'category', 'category_en') THEN 100
            WHEN column_name IN ('month_name', 'season') THEN 20
            WHEN column_name IN ('status', 'payment_type') THEN 30
            WHEN column_name = 'state' THEN 2 END AS max_length,
       CASE WHEN column_name = 'zip' AND table_name = 'dim_location' THEN [-2147483648, 2147483647]
            WHEN column_name IN ('order_item_id', 'installments', 'score', 'order_review_count') THEN [0, 127]
            WHEN column_name = 'delay_days' THEN [-32768, 32767] END AS bounds,
       CASE WHEN regexp_matches(column_name, '^(price|value|freight)_') THEN 1e10
            WHEN column_name = 'response_hours' THEN 1e6
            WHEN column_name = 'rate' THEN 1e4 END AS too_large,
       CASE WHEN max_length IS NOT NULL THEN 'string'
            WHEN too_large = 1e10 THEN 'decimal(12,2)'
            WHEN too_large = 1e6 THEN 'decimal(8,2)'
            WHEN too_large = 1e4 THEN 'decimal(10,6)'
            WHEN bounds[2] = 127 OR column_name IN ('day', 'month', 'quarter') THEN 'tinyint'
            WHEN column_name IN ('delay_days', 'year') THEN 'smallint'
            WHEN column_name IN ('is_late', 'is_delivered') THEN 'boolean'
            WHEN column_name = 'date' THEN 'date'
            WHEN column_name = key_name AND table_name LIKE 'fact%' THEN 'bigint'
            WHEN column_name = 'zip' OR ends_with(column_name, '_sk') THEN 'int'
            ELSE 'double' END AS data_type
FROM named
