SELECT row_number() OVER (ORDER BY match_no) AS review_sk, * EXCLUDE (match_no, row_no)
FROM (SELECT * FROM review_matches QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY match_no) = 1)
