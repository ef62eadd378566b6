WITH placed AS (
    SELECT state, order_purchase_timestamp::DATE AS date, order_id
    FROM first_orders JOIN first_accounts USING (customer_id)
    WHERE state IS NOT NULL
)
SELECT state, date, count(order_id) AS actual_orders
FROM (SELECT DISTINCT state, DATE '2018-09-01' + unnest(range(28))::INT AS date
      FROM placed WHERE placed.date < '2018-09-01')
LEFT JOIN placed USING (state, date)
GROUP BY ALL
