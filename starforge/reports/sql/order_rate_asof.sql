WITH quoted AS (
    SELECT effective_date AS quote_date, first(mid ORDER BY request_no, position) AS rate
    FROM fx_quotes WHERE effective_date IS NOT NULL AND mid IS NOT NULL GROUP BY effective_date
), dated AS (
    SELECT row_no, order_id, order_purchase_timestamp::DATE AS bought,
           CASE WHEN order_purchase_timestamp IS NOT NULL THEN coalesce(
               (SELECT max(quote_date) FROM quoted WHERE quote_date <= order_purchase_timestamp::DATE),
               (SELECT min(quote_date) FROM quoted)) END AS quote_date
    FROM raw_orders
)
SELECT row_no, order_id, quote_date, rate, (bought - quote_date)::INT AS age_days
FROM dated LEFT JOIN quoted USING (quote_date)
