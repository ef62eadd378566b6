SELECT delay_days, count(*) AS reviews, count(*) FILTER (score = 1) AS score_1, count(*) FILTER (score = 2) AS score_2,
       count(*) FILTER (score = 3) AS score_3, count(*) FILTER (score = 4) AS score_4,
       count(*) FILTER (score = 5) AS score_5, avg(score) AS mean_score
FROM (SELECT score, (SELECT max(delay_days) FROM fact_order_item i WHERE i.order_id = r.order_id) AS delay_days
      FROM fact_review r)
GROUP BY delay_days
