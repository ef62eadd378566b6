WITH tokens AS (SELECT unnest(['', 'NA', 'N/A', 'NULL', 'null', 'NaN']))
SELECT row_number() OVER (ORDER BY row_no) AS position,
       if(review_id IN (FROM tokens), NULL, review_id) AS review_id,
       if(order_id IN (FROM tokens), NULL, order_id) AS order_id, review_score,
       if(review_comment IN (FROM tokens), NULL, review_comment) AS review_comment,
       review_creation_date, review_answer_timestamp
FROM raw_reviews
