SELECT row_number() OVER (ORDER BY min(row_no))::INT AS product_sk, product_id,
       product_category_name AS category, product_category_name_english AS category_en,
       weight_g, length_cm, height_cm, width_cm
FROM raw_products LEFT JOIN category_translation USING (product_category_name)
GROUP BY product_id, category, category_en, weight_g, length_cm, height_cm, width_cm
