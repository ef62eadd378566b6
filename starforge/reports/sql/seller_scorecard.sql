WITH supplied AS (
    SELECT * FROM fact_order_item JOIN dim_seller USING (seller_sk)
), sold AS (
    SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders,
           sum(coalesce(price_pln, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_pln,
           avg(is_late) FILTER (delay_days IS NOT NULL) AS late_share
    FROM supplied GROUP BY seller_id
), rated AS (
    SELECT seller_id, count(review_sk) AS reviews, avg(score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM supplied) LEFT JOIN fact_review USING (order_id)
    GROUP BY seller_id
)
SELECT seller_id, items, orders, revenue_pln, rank() OVER (ORDER BY revenue_pln DESC) AS revenue_rank,
       late_share, reviews, mean_score
FROM sold JOIN rated USING (seller_id)
