WITH sold AS (
    SELECT product_id, sum(coalesce(price_pln, 0)::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue_pln
    FROM fact_order_item JOIN dim_product USING (product_sk)
    GROUP BY product_id HAVING revenue_pln > 0
), ranked AS (
    SELECT *, row_number() OVER best AS place, (sum(revenue_pln) OVER best)::DECIMAL(20, 2) AS running_pln
    FROM sold WINDOW best AS (ORDER BY revenue_pln DESC, product_id)
)
SELECT *, CASE WHEN running_pln - revenue_pln < 0.8 * max(running_pln) OVER () THEN 'A'
               WHEN running_pln - revenue_pln < 0.95 * max(running_pln) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
