WITH headers AS (
    SELECT order_id, o.row_no AS order_row, customer_sk, order_status, geo_sk, time_sk, fx_sk
    FROM raw_orders o
    LEFT JOIN dim_customer c USING (customer_id)
    LEFT JOIN (SELECT zip, city, state, min(geo_sk) AS geo_sk FROM dim_location GROUP BY ALL) l
           ON l.zip::VARCHAR = c.zip AND l.city = c.city AND l.state = c.state
    LEFT JOIN dim_date d ON d.date = order_purchase_timestamp::DATE
    LEFT JOIN dim_fx x ON x.date = order_purchase_timestamp::DATE
), attempts AS (
    -- For each combination of rows, whether each of the eight steps found its match.
    SELECT 'fact_order_item' AS fact, row_no, price AS amount,
           [order_row, customer_sk, product_sk, seller_sk, length(order_status), geo_sk, time_sk, fx_sk] AS found
    FROM raw_order_items
    LEFT JOIN headers USING (order_id) LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_seller USING (seller_id)
    UNION ALL
    SELECT 'fact_payment', row_no, payment_value, [order_row, customer_sk, 1, 1, 1, 1, time_sk, fx_sk]
    FROM raw_payments LEFT JOIN headers USING (order_id)
    UNION ALL
    SELECT 'fact_review', row_no, NULL, [order_row, customer_sk, 1, 1, 1, 1, d.time_sk, 1]
    FROM raw_reviews LEFT JOIN headers USING (order_id) LEFT JOIN dim_date d ON date = review_creation_date::DATE
), furthest AS (
    SELECT fact, row_no, amount, max(list_position([step IS NULL FOR step IN found] || [true], true)) AS failed
    FROM attempts GROUP BY ALL
), survivors AS (
    SELECT 'fact_order_item' AS fact, arg_min(row_no, match_no) AS row_no, 'kept' AS kept
    FROM item_matches GROUP BY order_id, order_item_id
    UNION SELECT 'fact_payment', arg_min(row_no, match_no), 'kept'
    FROM payment_matches GROUP BY order_id, customer_sk, time_sk, payment_type, value_brl, installments
    UNION SELECT 'fact_review', arg_min(row_no, match_no), 'kept' FROM review_matches GROUP BY review_id
)
SELECT fact,
       coalesce(kept, ['no_order', 'no_customer', 'no_product', 'no_seller', 'no_status', 'no_location', 'no_date',
                       'no_rate', 'duplicate'][failed]) AS outcome,
       count(*) AS source_rows, fsum(amount) AS amount
FROM furthest LEFT JOIN survivors USING (fact, row_no)
GROUP BY ALL
