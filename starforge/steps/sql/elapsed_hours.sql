SELECT row_no,
       round_even((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 1e6 / 3600 * 100, 0) / 100
           AS response_hours
FROM raw_reviews
