SELECT order_id, row_no, review_id,
       CASE WHEN order_id IS NOT NULL THEN count(review_id) OVER (PARTITION BY order_id) END AS order_reviews
FROM raw_reviews
