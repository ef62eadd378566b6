WITH observed AS (
    SELECT product_id, date_trunc('month', order_purchase_timestamp)::DATE AS price_month,
           count(*) AS units, avg(price) AS price
    FROM (SELECT * FROM raw_order_items QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id, order_item_id)) i
    JOIN first_orders USING (order_id)
    WHERE product_id IS NOT NULL AND i.price > 0 AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT list(month) AS months
    FROM (SELECT unnest(generate_series(min(price_month), max(price_month), INTERVAL 1 MONTH))::DATE AS month
          FROM observed)
), sourced AS (
    SELECT product_id, month, coalesce(max(price_month) FILTER (price_month <= month), min(price_month)) AS price_month
    FROM (SELECT *, unnest((SELECT months FROM months)) AS month FROM observed)
    GROUP BY ALL
)
SELECT product_id, month, if(month = price_month, units, 0) AS units, price, price_month
FROM sourced JOIN observed USING (product_id, price_month)
