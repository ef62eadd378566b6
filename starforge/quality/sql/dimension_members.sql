-- The rows of the three dimensions that have a natural id.
SELECT 'dim_customer' AS dimension, customer_id AS natural_id, customer_sk AS sk, to_json(t) AS cells
FROM dim_customer t
UNION ALL SELECT 'dim_product', product_id, product_sk, to_json(t) FROM dim_product t
UNION ALL SELECT 'dim_seller', seller_id, seller_sk, to_json(t) FROM dim_seller t
