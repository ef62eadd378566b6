SELECT grouping(category_en, year, season)::INT AS level, category_en, year, season,
       count(*) AS items, count(DISTINCT order_id) AS orders,
       sum(coalesce(price_pln, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_pln,
       sum(coalesce(price_brl_real, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_real
FROM fact_order_item JOIN dim_product USING (product_sk) JOIN dim_date USING (time_sk)
GROUP BY CUBE (category_en, year, season)
HAVING count(*) > 0
