SELECT period, strptime(period, '%m/%Y')::DATE AS month, count(row_no) AS order_rows
FROM inflation LEFT JOIN raw_orders ON strftime(order_purchase_timestamp, '%m/%Y') = period
GROUP BY period
