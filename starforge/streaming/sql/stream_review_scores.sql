WITH counted AS (
    SELECT date_trunc('week', review_creation_date)::DATE AS week, review_score
    FROM raw_reviews
    WHERE review_id IS NOT NULL AND review_creation_date IS NOT NULL AND review_score BETWEEN 1 AND 5
    QUALIFY row_no = min(row_no) OVER (PARTITION BY review_id)
)
SELECT window_start, count(*) AS reviews, count(*) FILTER (review_score <= 2) AS low_reviews,
       avg(review_score) AS mean_score
FROM (SELECT review_score, week - unnest([0, 7, 14, 21]) AS window_start FROM counted)
GROUP BY window_start
