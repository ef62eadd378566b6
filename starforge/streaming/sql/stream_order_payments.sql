WITH paid AS (
    SELECT order_id, count(*) AS payments,
           sum((round_even(payment_value * 100, 0) / 100)::DECIMAL(20, 2)) AS paid_brl
    FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM raw_payments WHERE order_id IS NOT NULL)
    GROUP BY order_id
)
SELECT order_id, order_purchase_timestamp AS purchased_at, coalesce(paid.payments, 0) AS payments,
       coalesce(paid_brl, 0)::DECIMAL(20, 2) AS paid_brl,
       CASE WHEN row_no IS NULL THEN 'no_order' WHEN paid.payments IS NULL THEN 'unpaid' ELSE 'matched' END AS outcome
FROM first_orders FULL JOIN paid USING (order_id)
