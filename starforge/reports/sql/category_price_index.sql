WITH prices AS (
    SELECT category, product_id, date_trunc('month', date)::DATE AS month, avg(price_brl) AS price
    FROM fact_order_item JOIN dim_product USING (product_sk) JOIN dim_date USING (time_sk)
    WHERE price_brl > 0 AND category IS NOT NULL
    GROUP BY 1, 2, 3
), links AS (
    SELECT a.category, a.month, count(b.price) AS matched_products,
           sum(a.price) FILTER (b.price IS NOT NULL) / sum(b.price) AS link
    FROM prices a
    LEFT JOIN prices b
           ON b.category = a.category AND b.product_id = a.product_id AND b.month = a.month - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, CASE WHEN link IS NOT NULL THEN product(link) OVER (PARTITION BY category ORDER BY month) END AS price_index
FROM links
