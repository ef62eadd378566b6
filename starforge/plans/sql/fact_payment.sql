SELECT row_number() OVER (ORDER BY first_match) AS payment_sk, * EXCLUDE (first_match)
FROM (SELECT * EXCLUDE (match_no, row_no), min(match_no) AS first_match FROM payment_matches GROUP BY ALL)
