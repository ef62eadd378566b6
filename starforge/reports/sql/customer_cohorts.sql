WITH bought AS (
    SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM first_orders JOIN first_accounts USING (customer_id)
    WHERE person IS NOT NULL AND month IS NOT NULL
), cells AS (
    SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, count(DISTINCT person) AS people,
           count(*) AS orders
    FROM (SELECT *, min(month) OVER (PARTITION BY person) AS cohort FROM bought)
    GROUP BY ALL
)
SELECT *, people / arg_min(people, months_since) OVER (PARTITION BY cohort) AS retention FROM cells
