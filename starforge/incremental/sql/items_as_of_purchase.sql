WITH addresses AS (
    (SELECT DISTINCT ON (customer_id) customer_id, zip, city, state, NULL::TIMESTAMP AS since FROM raw_customers ORDER BY row_no)
    UNION ALL
    (SELECT DISTINCT ON (customer_id, changed_at) customer_id, zip, city, state, changed_at
     FROM customer_changes WHERE NOT deleted ORDER BY change_no DESC)
), listings AS (
    (SELECT DISTINCT ON (product_id) product_id, product_category_name, weight_g, NULL::TIMESTAMP AS since
     FROM raw_products ORDER BY row_no)
    UNION ALL
    (SELECT DISTINCT ON (product_id, changed_at) product_id, product_category_name, weight_g, changed_at
     FROM product_changes WHERE NOT deleted ORDER BY change_no DESC)
)
SELECT DISTINCT ON (i.row_no) i.row_no, o.customer_id, i.product_id, order_purchase_timestamp AS purchased_at,
       zip, city, state, a.since AS address_since, product_category_name AS category, weight_g, p.since AS product_since
FROM raw_order_items i
LEFT JOIN first_orders o USING (order_id)
LEFT JOIN addresses a ON a.customer_id = o.customer_id AND coalesce(a.since, '-infinity') <= order_purchase_timestamp
LEFT JOIN listings p ON p.product_id = i.product_id AND coalesce(p.since, '-infinity') <= order_purchase_timestamp
ORDER BY a.since DESC NULLS LAST, p.since DESC NULLS LAST
