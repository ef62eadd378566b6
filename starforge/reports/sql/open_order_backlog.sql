WITH latest AS (
    SELECT * FROM raw_orders WHERE order_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)
), spans AS (
    SELECT order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS arrived,
           order_estimated_delivery_date::DATE AS due
    FROM latest WHERE order_delivered_customer_date >= order_purchase_timestamp
)
SELECT date, count(*) FILTER (bought = date) AS opened, count(*) FILTER (arrived = date) AS closed,
       count(*) FILTER (arrived > date) AS under_way, count(*) FILTER (arrived > date AND due <= date) AS overdue
FROM (SELECT unnest(generate_series(min(bought), max(arrived), INTERVAL 1 DAY))::DATE AS date FROM spans)
LEFT JOIN spans ON date BETWEEN bought AND arrived
GROUP BY date
