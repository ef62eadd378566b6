WITH sides AS (
    SELECT order_id,
           CASE WHEN items > 0 THEN coalesce(price_brl, 0) + coalesce(freight_brl, 0) END::DECIMAL(20, 2) AS billed_brl,
           CASE WHEN payments > 0 THEN coalesce(paid_brl, 0) END::DECIMAL(20, 2) AS paid_brl
    FROM order_summary
    WHERE items > 0 OR payments > 0
)
SELECT *, (paid_brl - billed_brl)::DECIMAL(20, 2) AS difference,
       CASE WHEN billed_brl IS NULL THEN 'no_items' WHEN paid_brl IS NULL THEN 'no_payment'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS verdict
FROM sides
WHERE difference IS DISTINCT FROM 0
