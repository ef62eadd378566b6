WITH halves AS (
    SELECT row_no, if(row_number() OVER (ORDER BY row_no) <= count(*) OVER () // 2, 1, 2) AS half FROM raw_payments
)
SELECT row_number() OVER (ORDER BY first_match) AS payment_sk, * EXCLUDE (first_match)
FROM (SELECT * EXCLUDE (match_no, row_no, half), min(match_no) AS first_match, min(half) AS delivery
      FROM payment_matches JOIN halves USING (row_no) GROUP BY ALL)
