SELECT product_id, product_category_name AS category
FROM (SELECT * FROM raw_products WHERE product_id IS NOT NULL
      QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id))
QUALIFY category IS NULL OR count(category) OVER (ORDER BY row_no DESC) <= count(category) OVER () // 5
