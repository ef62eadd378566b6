WITH sent AS (
    SELECT order_id, count(*) AS source_rows, count(DISTINCT (payment_type, payment_installments, value_brl)) AS d,
           sum(coalesce(value_brl, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS source_brl
    FROM (SELECT *, round_even(payment_value * 100, 0) / 100 AS value_brl FROM raw_payments)
    GROUP BY order_id
), built AS (
    SELECT order_id, count(*) AS fact_rows, sum(coalesce(value_brl, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS fact_brl
    FROM fact_payment GROUP BY order_id
)
SELECT order_id, source_rows, fact_rows, source_rows - d AS merged_rows, fact_rows - d AS added_rows,
       source_brl, fact_brl
FROM built JOIN sent USING (order_id)
WHERE merged_rows > 0 OR added_rows > 0
