SELECT row_number() OVER (ORDER BY order_status)::INT AS status_sk, order_status AS status
FROM raw_orders
WHERE order_status IS NOT NULL
GROUP BY order_status
