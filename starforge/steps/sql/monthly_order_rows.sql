SELECT order_status, date_trunc('month', order_purchase_timestamp)::DATE AS month, count(*) AS order_rows
FROM raw_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
