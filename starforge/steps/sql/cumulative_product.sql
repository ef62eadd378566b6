SELECT *, order_rows / lag(order_rows) OVER history AS growth,
       CASE WHEN growth IS NOT NULL THEN order_rows / first(order_rows) OVER history END AS volume_index
FROM monthly_order_rows
WINDOW history AS (PARTITION BY order_status ORDER BY month)
