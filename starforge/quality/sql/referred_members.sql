-- The ids that orders and items name, with how often and where first.
SELECT dimension, natural_id, count(*) AS referring_rows, min(row_no) AS first_row_no
FROM (SELECT 'dim_customer' AS dimension, customer_id AS natural_id, row_no FROM raw_orders
      UNION ALL SELECT 'dim_product', product_id, row_no FROM raw_order_items
      UNION ALL SELECT 'dim_seller', seller_id, row_no FROM raw_order_items)
WHERE natural_id IS NOT NULL
GROUP BY ALL
