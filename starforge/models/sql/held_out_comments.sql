SELECT review_id, (review_score <= 2)::TINYINT AS is_low
FROM (SELECT * FROM raw_reviews WHERE review_id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY review_id))
WHERE review_score BETWEEN 1 AND 5 AND review_comment != '' AND review_creation_date >= '2018-05-01'
