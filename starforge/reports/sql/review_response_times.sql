SELECT date_trunc('month', date)::DATE AS month, score, count(*) AS reviews, count(response_hours) AS answered,
       count(*) FILTER (response_hours < 0) AS negative,
       avg(response_hours) FILTER (response_hours >= 0) AS mean_hours,
       quantile_cont(response_hours, 0.5) FILTER (response_hours >= 0) AS median_hours,
       quantile_cont(response_hours, 0.95) FILTER (response_hours >= 0) AS p95_hours
FROM fact_review JOIN dim_date USING (time_sk)
GROUP BY 1, 2
