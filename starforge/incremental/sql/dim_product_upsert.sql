WITH compared AS (
    SELECT *, (product_category_name, weight_g, length_cm, height_cm, width_cm) AS attributes,
           lag(attributes, 1, attributes) OVER (PARTITION BY product_id ORDER BY row_no) AS before
    FROM raw_products WHERE product_id IS NOT NULL
), latest AS (
    SELECT *, min(row_no) OVER product AS first_row_no,
           count(*) FILTER (attributes IS DISTINCT FROM before) OVER product AS changes
    FROM compared WINDOW product AS (PARTITION BY product_id) QUALIFY row_no = max(row_no) OVER product
)
SELECT row_number() OVER (ORDER BY first_row_no)::INT AS product_sk, product_id, product_category_name AS category,
       product_category_name_english AS category_en, weight_g, length_cm, height_cm, width_cm, changes
FROM latest LEFT JOIN category_translation USING (product_category_name)
