SELECT year, quarter, category,
       row_number() OVER (PARTITION BY year, quarter, category ORDER BY revenue_real DESC, product_id)::INT AS place,
       product_id, items, revenue_real
FROM (SELECT year, quarter, category, product_id, count(*) AS items,
             sum(coalesce(price_brl_real, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_real
      FROM fact_order_item JOIN dim_product USING (product_sk) JOIN dim_date USING (time_sk)
      GROUP BY ALL)
QUALIFY place <= 10
