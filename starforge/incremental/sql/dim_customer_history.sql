WITH moves AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY lag((zip, city, state)) OVER (PARTITION BY customer_id ORDER BY row_no) IS DISTINCT FROM (zip, city, state)
)
SELECT customer_id, (row_number() OVER history)::INT AS version, zip, city, state, row_no AS valid_from,
       lead(row_no) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY customer_id ORDER BY row_no)
