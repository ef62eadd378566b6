-- Each day of the default window, with its rate as first quoted and as last revised.
WITH quoted AS (
    SELECT effective_date AS date,
           first(mid ORDER BY request_no, position) AS rate, last(mid ORDER BY request_no, position) AS revised_rate
    FROM fx_quotes
    WHERE mid IS NOT NULL AND effective_date BETWEEN DATE '2016-09-04' AND DATE '2018-10-17'
    GROUP BY effective_date
), days AS (
    SELECT unnest(generate_series(DATE '2016-09-04', DATE '2018-10-17', INTERVAL 1 DAY))::DATE AS date
), sourced AS (
    SELECT date, coalesce((SELECT max(date) FROM quoted WHERE quoted.date <= days.date),
                          (SELECT min(date) FROM quoted)) AS quote_date
    FROM days
)
SELECT sourced.date, quote_date, rate, revised_rate FROM sourced LEFT JOIN quoted ON quoted.date = quote_date
