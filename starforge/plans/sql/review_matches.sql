-- Every combination of a review with its order rows and customer rows, numbered in order.
SELECT row_number() OVER (ORDER BY r.row_no, o.row_no, customer_sk) AS match_no, r.row_no,
       review_id, order_id, customer_sk, time_sk, review_score AS score,
       count(review_id) OVER (PARTITION BY order_id) AS order_review_count,
       round_even((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 1e6 / 3600 * 100, 0) / 100
           AS response_hours
FROM raw_reviews r
JOIN raw_orders o USING (order_id)
JOIN dim_customer USING (customer_id)
JOIN dim_date ON date = review_creation_date::DATE
