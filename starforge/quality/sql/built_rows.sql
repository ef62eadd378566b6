-- The rows of all ten tables as built, each as one JSON object.
SELECT 'dim_customer' AS table_name, customer_sk::BIGINT AS sk, to_json(t) AS cells FROM dim_customer t
UNION ALL SELECT 'dim_product', product_sk, to_json(t) FROM dim_product t
UNION ALL SELECT 'dim_location', geo_sk, to_json(t) FROM dim_location t
UNION ALL SELECT 'dim_fx', fx_sk, to_json(t) FROM dim_fx t
UNION ALL SELECT 'dim_date', time_sk, to_json(t) FROM dim_date t
UNION ALL SELECT 'dim_seller', seller_sk, to_json(t) FROM dim_seller t
UNION ALL SELECT 'dim_order_status', status_sk, to_json(t) FROM dim_order_status t
UNION ALL SELECT 'fact_order_item', order_item_sk, to_json(t) FROM fact_order_item t
UNION ALL SELECT 'fact_payment', payment_sk, to_json(t) FROM fact_payment t
UNION ALL SELECT 'fact_review', review_sk, to_json(t) FROM fact_review t
