SELECT *, arg_max(order_rows, month) OVER (PARTITION BY order_status) AS base FROM monthly_order_rows
